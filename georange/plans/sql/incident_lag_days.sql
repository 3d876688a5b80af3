-- Absolute days between the strictly parsed occurrence and update instants (DuckDB).
SELECT record_id, abs(epoch_ms(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) - epoch_ms(CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END)) / 86400000.0 AS lag_days FROM incidents
