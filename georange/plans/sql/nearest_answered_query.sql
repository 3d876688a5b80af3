-- The past query nearest to each valid points_ line in (cx, cy, radius), ties to the lowest id (DuckDB).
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
), past AS (
    SELECT * FROM answered_queries WHERE isfinite(cx) AND isfinite(cy) AND isfinite(radius) AND radius >= 0
), ranked AS (
    SELECT q.query_id, p.answer_id, p.count, p.avg,
           sqrt((p.cx - q.cx) * (p.cx - q.cx) + (p.cy - q.cy) * (p.cy - q.cy) + (p.radius - q.radius) * (p.radius - q.radius)) AS distance,
           row_number() OVER (PARTITION BY q.query_id ORDER BY distance, p.answer_id) AS place
    FROM valid q JOIN past p ON isfinite(q.cx) AND isfinite(q.cy) AND isfinite(q.radius) AND q.radius >= 0
)
SELECT q.query_id, q.workload, r.answer_id, r.distance, r.count, r.avg
FROM valid q LEFT JOIN ranked r ON r.query_id = q.query_id AND r.place = 1
