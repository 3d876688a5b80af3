-- Distinct (query, cell) pairs: a corner of the cell lies strictly inside the
-- disc of a valid cells_ line (DuckDB).
WITH lines AS (
    SELECT query_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM workload_lines WHERE starts_with(workload, 'cells_')
), fields AS (
    SELECT *, list_transform(string_split(t, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS parts
    FROM lines
), valid AS (
    SELECT query_id, TRY_CAST(parts[1] AS DOUBLE) AS cx, TRY_CAST(parts[2] AS DOUBLE) AS cy, TRY_CAST(parts[3] AS DOUBLE) AS radius
    FROM fields
    WHERE t <> '' AND len(parts) = 3
      AND list_bool_and(list_transform(parts, lambda f:
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f = 'NaN'))
)
SELECT DISTINCT q.query_id, g.cell_id
FROM valid q JOIN grid_cells g
  ON q.radius > sqrt((g.x - q.cx) * (g.x - q.cx) + (g.y - q.cy) * (g.y - q.cy))
WHERE isfinite(q.cx) AND isfinite(q.cy) AND isfinite(q.radius) AND q.radius >= 0
