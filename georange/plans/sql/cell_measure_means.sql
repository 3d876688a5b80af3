-- Row count and mean of every non-null activity measure per square (DuckDB).
SELECT square_id, count(*) AS rows, avg(smsin) AS avg_smsin, avg(smsout) AS avg_smsout,
       avg(callin) AS avg_callin, avg(callout) AS avg_callout,
       avg(internet_traffic) AS avg_internet_traffic
FROM activity GROUP BY square_id
