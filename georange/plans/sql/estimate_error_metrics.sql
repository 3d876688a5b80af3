-- MSE, RMSE, MAE, R squared and explained variance of the default linear model (DuckDB).
WITH pred AS (
    SELECT answer_id, cx, cy, radius, count,
           150.0 + 20.0 * cx + (-30.0) * cy + 2500.0 * radius AS prediction
    FROM answered_queries
)
SELECT avg((count - prediction) * (count - prediction)) AS mse,
       sqrt(avg((count - prediction) * (count - prediction))) AS rmse,
       avg(abs(count - prediction)) AS mae,
       CASE WHEN var_pop(count) > 0 THEN 1 - avg((count - prediction) * (count - prediction)) / var_pop(count) END AS r2,
       avg((prediction - (SELECT avg(count) FROM pred)) * (prediction - (SELECT avg(count) FROM pred))) AS explained_variance
FROM pred
