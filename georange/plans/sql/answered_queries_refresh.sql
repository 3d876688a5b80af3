-- Past queries with the count and mean update lag of the points now in their open discs (DuckDB).
WITH pairs AS (
    SELECT a.answer_id, count(*) AS n, avg(CASE WHEN NOT isnan(p.update_in_days) THEN p.update_in_days END) AS v
    FROM answered_queries a JOIN measured_points p
      ON isfinite(p.x) AND isfinite(p.y) AND isfinite(a.cx) AND isfinite(a.cy) AND isfinite(a.radius) AND a.radius >= 0
     AND a.radius > sqrt((p.x - a.cx) * (p.x - a.cx) + (p.y - a.cy) * (p.y - a.cy))
    GROUP BY a.answer_id
)
SELECT a.answer_id, a.workload, a.cx, a.cy, a.radius, a.count AS old_count, a.avg AS old_avg,
       coalesce(n, 0) AS count, CASE WHEN n IS NULL THEN 0.0 ELSE v END AS avg
FROM answered_queries a LEFT JOIN pairs USING (answer_id)
