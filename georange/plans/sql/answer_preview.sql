-- The first 20 flagship answers by query id (DuckDB).
WITH lines AS (
    SELECT query_id, workload, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM workload_lines WHERE starts_with(workload, 'points_')
), fields AS (
    SELECT *, list_transform(string_split(t, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS parts
    FROM lines
), valid AS (
    SELECT query_id, workload, line_no,
           TRY_CAST(parts[1] AS DOUBLE) AS cx, TRY_CAST(parts[2] AS DOUBLE) AS cy, TRY_CAST(parts[3] AS DOUBLE) AS radius
    FROM fields
    WHERE t <> '' AND len(parts) = 3
      AND list_bool_and(list_transform(parts, lambda f:
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR f = 'NaN'))
), pts AS (
    SELECT point_id, x, y, CASE WHEN isnan(update_in_days) THEN NULL ELSE update_in_days END AS v
    FROM measured_points
    WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), pairs AS (
    SELECT q.query_id, p.point_id, p.v,
           sqrt((p.x - q.cx) * (p.x - q.cx) + (p.y - q.cy) * (p.y - q.cy)) AS distance
    FROM valid q JOIN pts p
      ON q.radius > sqrt((p.x - q.cx) * (p.x - q.cx) + (p.y - q.cy) * (p.y - q.cy))
    WHERE isfinite(q.cx) AND isfinite(q.cy) AND isfinite(q.radius) AND q.radius >= 0
), answers AS (
    SELECT q.workload, q.query_id, q.line_no, q.cx, q.cy, q.radius,
           count(pairs.point_id) AS count,
           CASE WHEN count(pairs.point_id) = 0 THEN 0.0 ELSE avg(pairs.v) END AS avg
    FROM valid q LEFT JOIN pairs USING (query_id)
    GROUP BY q.workload, q.query_id, q.line_no, q.cx, q.cy, q.radius
)
SELECT query_id, workload, cx, cy, radius, count, avg FROM answers ORDER BY query_id LIMIT 20 OFFSET 0
