-- Per valid cells_ line and UTC day with activity: cells in the disc and the mean of their means of that day (DuckDB).
WITH lines AS (
    SELECT query_id, workload, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM workload_lines WHERE starts_with(workload, 'cells_')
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
), dated AS (
    SELECT square_id, smsin, DATE '1970-01-01' + CAST(floor(time_interval / 86400000) AS INTEGER) AS day FROM activity
), means AS (
    SELECT square_id, day, avg(smsin) AS m FROM dated GROUP BY square_id, day
), days AS (
    SELECT DISTINCT day FROM dated
), qc AS (
    SELECT DISTINCT q.query_id, g.cell_id
    FROM valid q JOIN grid_cells g
      ON q.radius > sqrt((g.x - q.cx) * (g.x - q.cx) + (g.y - q.cy) * (g.y - q.cy))
    WHERE isfinite(q.cx) AND isfinite(q.cy) AND isfinite(q.radius) AND q.radius >= 0
), agg AS (
    SELECT qc.query_id, days.day, count(*) AS n, avg(means.m) AS a
    FROM qc CROSS JOIN days LEFT JOIN means ON means.square_id = qc.cell_id AND means.day = days.day
    GROUP BY qc.query_id, days.day
)
SELECT q.workload, q.query_id, q.line_no, q.cx, q.cy, q.radius, days.day,
       agg.a AS avg_smsin, coalesce(agg.n, 0) AS cell_count
FROM valid q CROSS JOIN days LEFT JOIN agg ON agg.query_id = q.query_id AND agg.day = days.day
