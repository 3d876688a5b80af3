-- Exact count and average update lag of measured points strictly inside the
-- disc of every valid points_ workload line (DuckDB dialect).
WITH lines AS (
    SELECT query_id, workload, line_no,
           regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM workload_lines
    WHERE starts_with(workload, 'points_')
), fields AS (
    SELECT query_id, workload, line_no, t,
           list_transform(string_split(t, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS parts
    FROM lines
), valid AS (
    SELECT query_id, workload, line_no,
           TRY_CAST(parts[1] AS DOUBLE) AS cx,
           TRY_CAST(parts[2] AS DOUBLE) AS cy,
           TRY_CAST(parts[3] AS DOUBLE) AS radius
    FROM fields
    WHERE t <> '' AND NOT starts_with(t, '#') AND len(parts) = 3
      AND list_bool_and(list_transform(parts, lambda f:
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f = 'NaN'))
), pts AS (
    SELECT x, y, CASE WHEN isnan(update_in_days) THEN NULL ELSE update_in_days END AS v
    FROM measured_points
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), matched AS (
    SELECT q.query_id, count(*) AS n, avg(p.v) AS a
    FROM valid q JOIN pts p
      ON q.radius > sqrt((p.x - q.cx) * (p.x - q.cx) + (p.y - q.cy) * (p.y - q.cy))
    WHERE isfinite(q.cx) AND isfinite(q.cy) AND isfinite(q.radius) AND q.radius >= 0
    GROUP BY q.query_id
)
SELECT q.workload, q.query_id, q.line_no, q.cx, q.cy, q.radius,
       coalesce(m.n, 0) AS count,
       CASE WHEN coalesce(m.n, 0) = 0 THEN 0.0 ELSE m.a END AS avg
FROM valid q LEFT JOIN matched m USING (query_id)
