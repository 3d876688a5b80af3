-- Complete incident rows as (x, y, days from occurrence to last update) (DuckDB).
WITH incident_complete_rows AS (
SELECT * FROM incidents
WHERE record_id IS NOT NULL AND case_number IS NOT NULL AND date IS NOT NULL AND updated_on IS NOT NULL
  AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND beat IS NOT NULL AND district IS NOT NULL
  AND primary_type IS NOT NULL AND description IS NOT NULL
)
SELECT x_coordinate AS x, y_coordinate AS y, abs(epoch_ms(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) - epoch_ms(CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END)) / 86400000.0 AS time_to_update
FROM incident_complete_rows
