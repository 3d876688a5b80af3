-- Incident category counts per nearest (beat, district) centre: (500, 5), (1000, 10),
-- (1500, 15), (2000, 20), numbered 0..3, ties to the lowest (DuckDB).
WITH rows AS (
    SELECT primary_type,
           CAST(regexp_replace(beat, '^\s+|\s+$', '', 'g') AS DOUBLE) AS b,
           CAST(regexp_replace(district, '^\s+|\s+$', '', 'g') AS DOUBLE) AS d
    FROM incidents
    WHERE regexp_full_match(regexp_replace(beat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(regexp_replace(district, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), centres(cluster, cb, cd) AS (
    VALUES (0, 500.0::DOUBLE, 5.0::DOUBLE), (1, 1000.0::DOUBLE, 10.0::DOUBLE),
           (2, 1500.0::DOUBLE, 15.0::DOUBLE), (3, 2000.0::DOUBLE, 20.0::DOUBLE)
), ranked AS (
    SELECT r.primary_type, c.cluster,
           row_number() OVER (PARTITION BY r.rid ORDER BY sqrt((r.b - c.cb) * (r.b - c.cb) + (r.d - c.cd) * (r.d - c.cd)), c.cluster) AS rk
    FROM (SELECT *, row_number() OVER () AS rid FROM rows) r, centres c
), counts AS (
    SELECT cluster, primary_type AS label, count(*) AS count FROM ranked WHERE rk = 1 GROUP BY cluster, primary_type
)
SELECT cluster, label, count FROM counts
