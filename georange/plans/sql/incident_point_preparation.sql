-- Valid-coordinate incidents min-max scaled to [-0.5, 0.5] with their update lag (DuckDB).
WITH kept AS (
    SELECT * FROM incidents
    WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0
), s AS (
    SELECT min(x_coordinate) AS x0, max(x_coordinate) AS x1, min(y_coordinate) AS y0, max(y_coordinate) AS y1 FROM kept
)
SELECT record_id,
       CASE WHEN s.x1 = s.x0 THEN 0.0 ELSE (CAST(x_coordinate AS DOUBLE) - s.x0) / (s.x1 - s.x0) * 1.0 + (-0.5) END AS x,
       CASE WHEN s.y1 = s.y0 THEN 0.0 ELSE (CAST(y_coordinate AS DOUBLE) - s.y0) / (s.y1 - s.y0) * 1.0 + (-0.5) END AS y,
       abs(epoch_ms(CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END) - epoch_ms(CASE WHEN regexp_full_match(updated_on, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END)) / 86400000.0 AS update_in_days
FROM kept, s
