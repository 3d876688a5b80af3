-- Answered queries with the default linear model's prediction: 150 + 20 cx - 30 cy
-- + 2500 radius, never clamped (DuckDB).
WITH pred AS (
    SELECT answer_id, cx, cy, radius, count,
           150.0 + 20.0 * cx + (-30.0) * cy + 2500.0 * radius AS prediction
    FROM answered_queries
)
SELECT * FROM pred
