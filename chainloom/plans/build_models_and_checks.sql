-- uses: staged
WITH keys (relation_name, key) AS (
    SELECT 'raw', tx_hash FROM raw_transactions
    UNION ALL SELECT 'staged', tx_hash FROM staged
    UNION ALL VALUES ('first', '1'), ('first', NULL), ('second', '1')
), counts AS (
    SELECT relation_name, key, count(*) AS n FROM keys GROUP BY ALL
), outcomes (relation_name, check_name, row_count, failures) AS (
    SELECT relation_name, 'unique', sum(n), count(key) FILTER (n > 1) FROM counts GROUP BY 1
    UNION ALL
    SELECT relation_name, 'not_null', count(*), count(*) - count(key) FROM keys GROUP BY 1
)
SELECT * REPLACE (row_count::BIGINT AS row_count), failures = 0 AS passed FROM outcomes
