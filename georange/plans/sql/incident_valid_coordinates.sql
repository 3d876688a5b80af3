-- Incidents with both planar coordinates present and non-zero (DuckDB).
SELECT record_id, case_number, x_coordinate, y_coordinate FROM incidents
WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0
