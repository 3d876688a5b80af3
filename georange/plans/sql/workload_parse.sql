-- Workload lines parsed by their workload's dimension (2 for cells_/points_, 8 for
-- vectors_d8_): centre values, radius and whether the query is usable (DuckDB).
WITH lines AS (
    SELECT query_id, workload, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t,
           CASE WHEN starts_with(workload, 'cells_') OR starts_with(workload, 'points_') THEN 2
                WHEN starts_with(workload, 'vectors_d8_') THEN 8 END AS d
    FROM workload_lines
), fields AS (
    SELECT *, list_transform(string_split(t, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS parts
    FROM lines WHERE d IS NOT NULL
), valid AS (
    SELECT query_id, workload, line_no, d,
           list_transform(parts, lambda f: TRY_CAST(f AS DOUBLE)) AS v
    FROM fields
    WHERE t <> '' AND len(parts) = d + 1
      AND list_bool_and(list_transform(parts, lambda f:
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f = 'NaN'))
)
SELECT query_id, workload, line_no, v[1:d] AS center, v[d + 1] AS radius,
       list_bool_and(list_transform(v, lambda x: isfinite(x))) AND v[d + 1] >= 0 AS usable
FROM valid
