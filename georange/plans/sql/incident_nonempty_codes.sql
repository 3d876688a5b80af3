-- Incidents whose beat and district are present and not the empty string (DuckDB).
SELECT record_id, beat, district, primary_type FROM incidents
WHERE beat IS NOT NULL AND beat <> '' AND district IS NOT NULL AND district <> ''
