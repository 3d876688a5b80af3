-- Per valid cells_ line: distinct grid cells with a corner strictly inside the
-- disc and the equal-weight mean of those cells' mean incoming SMS (DuckDB).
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
), means AS (
    SELECT square_id, avg(smsin) AS m FROM activity GROUP BY square_id
), qc AS (
    SELECT DISTINCT q.query_id, g.cell_id
    FROM valid q JOIN grid_cells g
      ON q.radius > sqrt((g.x - q.cx) * (g.x - q.cx) + (g.y - q.cy) * (g.y - q.cy))
    WHERE isfinite(q.cx) AND isfinite(q.cy) AND isfinite(q.radius) AND q.radius >= 0
), agg AS (
    SELECT qc.query_id, count(*) AS n, avg(means.m) AS a
    FROM qc LEFT JOIN means ON means.square_id = qc.cell_id
    GROUP BY qc.query_id
)
SELECT q.workload, q.query_id, q.line_no, q.cx, q.cy, q.radius,
       agg.a AS avg_smsin, coalesce(agg.n, 0) AS cell_count
FROM valid q LEFT JOIN agg USING (query_id)
