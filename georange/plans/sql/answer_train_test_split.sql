-- 90/10 split decided by answer id and seed 12345: U = first 13 hex digits of
-- md5('12345:split:<answer_id>') / 2^52; train when U < 0.9 (DuckDB).
SELECT answer_id,
       CASE WHEN CAST(('0x' || substr(md5('12345:split:' || CAST(answer_id AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.9
            THEN 'train' ELSE 'test' END AS part
FROM answered_queries
