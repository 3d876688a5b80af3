-- Answered queries routed to the default clustered model (intercept 20*j, weights
-- 100, -100, 3000 on cx, cy, radius) and its count estimate (DuckDB).
WITH centres(cluster, x, y, r) AS (
    VALUES (0, -0.2::DOUBLE, -0.2::DOUBLE, 0.05::DOUBLE), (1, 0.2::DOUBLE, 0.2::DOUBLE, 0.05::DOUBLE),
           (2, 0.0::DOUBLE, 0.0::DOUBLE, 0.1::DOUBLE), (3, -0.2::DOUBLE, 0.2::DOUBLE, 0.08::DOUBLE),
           (4, 0.2::DOUBLE, -0.2::DOUBLE, 0.08::DOUBLE)
), ranked AS (
    SELECT a.answer_id, a.cx, a.cy, a.radius, a.count, c.cluster,
           sqrt((a.cx - c.x) * (a.cx - c.x) + (a.cy - c.y) * (a.cy - c.y) + (a.radius - c.r) * (a.radius - c.r)) AS distance,
           row_number() OVER (PARTITION BY a.answer_id ORDER BY
               sqrt((a.cx - c.x) * (a.cx - c.x) + (a.cy - c.y) * (a.cy - c.y) + (a.radius - c.r) * (a.radius - c.r)), c.cluster) AS rk
    FROM answered_queries a, centres c
), assigned AS (
    SELECT answer_id, cx, cy, radius, count, cluster, distance FROM ranked WHERE rk = 1
)
SELECT answer_id, cx, cy, radius, count, cluster,
       20.0 * cluster + 100.0 * cx + (-100.0) * cy + 3000.0 * radius AS prediction
FROM assigned
