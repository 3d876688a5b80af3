-- Count and mean update lag per points_ line over points prepared from the raw incidents (DuckDB).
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
), kept AS (
    SELECT * FROM incidents
    WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0
), s AS (
    SELECT min(x_coordinate) AS x0, max(x_coordinate) AS x1, min(y_coordinate) AS y0, max(y_coordinate) AS y1 FROM kept
), pts AS (
    SELECT record_id AS point_id, x, y, update_in_days AS v FROM (
SELECT record_id,
       CASE WHEN s.x1 = s.x0 THEN 0.0 ELSE (CAST(x_coordinate AS DOUBLE) - s.x0) / (s.x1 - s.x0) * 1.0 + (-0.5) END AS x,
       CASE WHEN s.y1 = s.y0 THEN 0.0 ELSE (CAST(y_coordinate AS DOUBLE) - s.y0) / (s.y1 - s.y0) * 1.0 + (-0.5) END AS y,
       abs(epoch_ms(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) - epoch_ms(CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END)) / 86400000.0 AS update_in_days
FROM kept, s
    )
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
SELECT workload, query_id, line_no, cx, cy, radius, count, avg FROM answers
