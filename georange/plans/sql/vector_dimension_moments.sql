-- Per dimension of the usable vectors (8 finite values): count, sum, sum of
-- squares, mean and population standard deviation (DuckDB).
WITH pts AS (
    SELECT scaled_open AS p FROM vector_points
    WHERE scaled_open IS NOT NULL AND len(scaled_open) = 8
      AND list_bool_and(list_transform(scaled_open, lambda v: v IS NOT NULL AND isfinite(v)))
), cells AS (
    SELECT CAST(d.i - 1 AS INTEGER) AS dim, p[d.i] AS v FROM pts, range(1, 9) AS d(i)
)
SELECT dim, count(*) AS n, sum(v) AS sum, sum(v * v) AS sum_sq, avg(v) AS mean, stddev_pop(v) AS stddev
FROM cells GROUP BY dim
