-- Per trimmed district of the current rows: incidents, those with a lag, mean and max lag (DuckDB).
WITH ranked AS (
    SELECT *, CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS updated_at,
           count(*) OVER (PARTITION BY record_id) AS versions,
           row_number() OVER (PARTITION BY record_id ORDER BY CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END DESC NULLS LAST,
               case_number DESC NULLS LAST, date DESC NULLS LAST, updated_on DESC NULLS LAST,
               x_coordinate DESC NULLS LAST, y_coordinate DESC NULLS LAST, beat DESC NULLS LAST,
               district DESC NULLS LAST, primary_type DESC NULLS LAST, description DESC NULLS LAST) AS rk
    FROM incidents
), current AS (
    SELECT record_id, case_number, date, updated_on, updated_at, x_coordinate, y_coordinate,
           beat, district, primary_type, description, versions
    FROM ranked WHERE rk = 1
)
, lags AS (
    SELECT regexp_replace(district, '^\s+|\s+$', '', 'g') AS d,
           abs(epoch_ms(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) - epoch_ms(updated_at)) / 86400000.0 AS lag_days
    FROM current
)
SELECT d AS district, count(*) AS incidents, count(lag_days) AS with_lag,
       avg(lag_days) AS mean_lag_days, max(lag_days) AS max_lag_days
FROM lags WHERE d IS NOT NULL AND d <> '' GROUP BY d
