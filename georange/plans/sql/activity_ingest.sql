-- Distinct activity rows of squares present in the grid, slot start as a UTC timestamp (DuckDB).
SELECT DISTINCT square_id, make_timestamp(time_interval * 1000) AS slot_start, country_code,
       smsin, smsout, callin, callout, internet_traffic
FROM activity
WHERE square_id IN (SELECT cell_id FROM grid_cells)
