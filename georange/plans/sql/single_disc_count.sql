-- Measured points strictly inside the disc of radius 0.01 around (0.2, -0.2) (DuckDB).
SELECT count(*) AS count FROM measured_points
WHERE x IS NOT NULL AND y IS NOT NULL
  AND CAST(0.01 AS DOUBLE) > sqrt((x - CAST(0.2 AS DOUBLE)) * (x - CAST(0.2 AS DOUBLE))
                                + (y - CAST(-0.2 AS DOUBLE)) * (y - CAST(-0.2 AS DOUBLE)))
