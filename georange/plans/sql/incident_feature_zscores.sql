-- Numeric beat and district codes as z-scores with population standard deviation (DuckDB).
WITH rows AS (
    SELECT record_id,
           CAST(regexp_replace(beat, '^\s+|\s+$', '', 'g') AS DOUBLE) AS b,
           CAST(regexp_replace(district, '^\s+|\s+$', '', 'g') AS DOUBLE) AS d
    FROM incidents
    WHERE regexp_full_match(regexp_replace(beat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(regexp_replace(district, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), s AS (
    SELECT avg(b) AS mb, stddev_pop(b) AS sb, avg(d) AS md, stddev_pop(d) AS sd FROM rows
)
SELECT record_id,
       CASE WHEN s.sb > 0 THEN (b - s.mb) / s.sb ELSE b - s.mb END AS z_beat,
       CASE WHEN s.sd > 0 THEN (d - s.md) / s.sd ELSE d - s.md END AS z_district
FROM rows, s
