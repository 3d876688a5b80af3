-- Prediction of the default linear model and the residual count - prediction (DuckDB).
WITH pred AS (
    SELECT answer_id, cx, cy, radius, count,
           150.0 + 20.0 * cx + (-30.0) * cy + 2500.0 * radius AS prediction
    FROM answered_queries
)
SELECT answer_id, prediction, count - prediction AS residual FROM pred
