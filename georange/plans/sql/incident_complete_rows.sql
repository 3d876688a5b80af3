-- Incident rows with a value in every column; empty strings count as values (DuckDB).
SELECT * FROM incidents
WHERE record_id IS NOT NULL AND case_number IS NOT NULL AND date IS NOT NULL AND updated_on IS NOT NULL
  AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND beat IS NOT NULL AND district IS NOT NULL
  AND primary_type IS NOT NULL AND description IS NOT NULL
