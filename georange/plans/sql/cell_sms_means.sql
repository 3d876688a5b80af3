-- Mean of non-null incoming SMS and row count per activity square (DuckDB).
SELECT square_id, avg(smsin) AS avg_smsin, count(*) AS rows
FROM activity GROUP BY square_id
