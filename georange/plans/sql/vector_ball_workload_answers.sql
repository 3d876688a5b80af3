-- Per valid vectors_d8_ line (8 centre values, then the radius): vector points
-- of exactly 8 finite values within the closed Euclidean ball (DuckDB).
WITH lines AS (
    SELECT query_id, workload, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM workload_lines WHERE starts_with(workload, 'vectors_d8_')
), fields AS (
    SELECT *, list_transform(string_split(t, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS parts
    FROM lines
), valid AS (
    SELECT query_id, workload, line_no,
           list_transform(parts[1:8], lambda f: TRY_CAST(f AS DOUBLE)) AS c,
           TRY_CAST(parts[9] AS DOUBLE) AS radius
    FROM fields
    WHERE t <> '' AND len(parts) = 9
      AND list_bool_and(list_transform(parts, lambda f:
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f = 'NaN'))
), pts AS (
    SELECT scaled_open AS p FROM vector_points
    WHERE scaled_open IS NOT NULL AND len(scaled_open) = 8
      AND list_bool_and(list_transform(scaled_open, lambda v: v IS NOT NULL AND isfinite(v)))
), matched AS (
    SELECT q.query_id, count(*) AS n
    FROM valid q JOIN pts
      ON sqrt((p[1]-c[1])*(p[1]-c[1]) + (p[2]-c[2])*(p[2]-c[2]) + (p[3]-c[3])*(p[3]-c[3])
            + (p[4]-c[4])*(p[4]-c[4]) + (p[5]-c[5])*(p[5]-c[5]) + (p[6]-c[6])*(p[6]-c[6])
            + (p[7]-c[7])*(p[7]-c[7]) + (p[8]-c[8])*(p[8]-c[8])) <= q.radius
    WHERE list_bool_and(list_transform(q.c, lambda v: isfinite(v))) AND isfinite(q.radius) AND q.radius >= 0
    GROUP BY q.query_id
)
SELECT q.workload, q.query_id, q.line_no, q.c AS center, q.radius, coalesce(m.n, 0) AS count
FROM valid q LEFT JOIN matched m USING (query_id)
