-- Answered queries as labelled rows: the count as label, [cx, cy, radius] as features (DuckDB).
SELECT answer_id, CAST(count AS DOUBLE) AS label, [cx, cy, radius] AS features FROM answered_queries
