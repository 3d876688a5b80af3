-- Usable vectors (8 finite values) rescaled per dimension to [-0.5, 0.5] by that
-- dimension's own minimum and maximum; a constant dimension gives 0.0 (DuckDB).
WITH pts AS (
    SELECT point_id, scaled_open AS p FROM vector_points
    WHERE scaled_open IS NOT NULL AND len(scaled_open) = 8
      AND list_bool_and(list_transform(scaled_open, lambda v: v IS NOT NULL AND isfinite(v)))
), cells AS (
    SELECT point_id, d.i, p[d.i] AS v FROM pts, range(1, 9) AS d(i)
), ext AS (
    SELECT i, min(v) AS mn, max(v) AS mx FROM cells GROUP BY i
)
SELECT c.point_id,
       list(CASE WHEN e.mx = e.mn THEN 0.0 ELSE (c.v - e.mn) / (e.mx - e.mn) * 1.0 + (-0.5) END ORDER BY c.i) AS scaled
FROM cells c JOIN ext e USING (i)
GROUP BY c.point_id
