-- Incident rows whose case number is null or blank (DuckDB).
SELECT record_id, date, primary_type, case_number IS NULL AS is_null FROM incidents
WHERE case_number IS NULL OR regexp_replace(case_number, '^\s+|\s+$', '', 'g') = ''
