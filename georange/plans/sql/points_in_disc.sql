-- Measured points strictly inside the disc of radius 0.05 around (0.1, -0.1) (DuckDB).
SELECT point_id, x, y, update_in_days FROM measured_points
WHERE x IS NOT NULL AND y IS NOT NULL
  AND CAST(0.05 AS DOUBLE) > sqrt((x - CAST(0.1 AS DOUBLE)) * (x - CAST(0.1 AS DOUBLE))
                                + (y - CAST(-0.1 AS DOUBLE)) * (y - CAST(-0.1 AS DOUBLE)))
