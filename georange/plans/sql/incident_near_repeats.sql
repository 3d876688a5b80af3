-- Earlier incidents of the same category within 2,640 feet and 14 days, per record (DuckDB dialect).
WITH usable AS (
    SELECT DISTINCT record_id, upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g')) AS kind,
           x_coordinate::DOUBLE AS x, y_coordinate::DOUBLE AS y,
           epoch(TRY_STRPTIME(date, '%m/%d/%Y %I:%M:%S %p')) AS happened
    FROM incidents
    WHERE x_coordinate <> 0 AND y_coordinate <> 0
      AND regexp_full_match(date, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)')
), rows_ AS (
    SELECT * FROM usable WHERE kind <> '' AND happened IS NOT NULL
), pairs AS (
    SELECT a.record_id, b.record_id AS other, a.happened - b.happened AS gap
    FROM rows_ a JOIN rows_ b ON a.kind = b.kind AND b.happened < a.happened AND a.happened - b.happened <= 14 * 86400
    WHERE a.record_id <> b.record_id AND 2640 > sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))
)
SELECT r.record_id, count(DISTINCT p.other) AS earlier, min(p.gap) / 86400 AS days_since
FROM (SELECT DISTINCT record_id FROM rows_) r LEFT JOIN pairs p USING (record_id)
GROUP BY r.record_id
