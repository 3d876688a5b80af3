-- Valid incident rows typed: non-blank case number, strictly parsed date, non-zero
-- coordinates; codes trimmed with blanks as null, category upper-cased (DuckDB).
SELECT record_id, case_number, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at, CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS updated_at,
       x_coordinate, y_coordinate,
       nullif(regexp_replace(beat, '^\s+|\s+$', '', 'g'), '') AS beat,
       nullif(regexp_replace(district, '^\s+|\s+$', '', 'g'), '') AS district,
       upper(nullif(regexp_replace(primary_type, '^\s+|\s+$', '', 'g'), '')) AS primary_type,
       description
FROM incidents
WHERE case_number IS NOT NULL AND regexp_replace(case_number, '^\s+|\s+$', '', 'g') <> ''
  AND (CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) IS NOT NULL
  AND x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0
