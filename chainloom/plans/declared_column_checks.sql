-- uses: staged
WITH declared(relation_name, column_name, check_names) AS (
    VALUES ('raw', 'tx_hash', ['unique']), ('raw', 'ingested_at', ['not_null']),
        ('labels', 'address', ['unique', 'not_null']), ('labels', 'label', ['not_null']),
        ('staged', 'tx_hash', ['unique', 'not_null']), ('staged', 'to_address', ['not_null']),
        ('staged', 'from_address', ['unique', 'not_null']), ('staged', 'value_eth', ['not_null'])
), cells AS (
    UNPIVOT (
        SELECT 'raw' AS relation_name, [COLUMNS(['tx_hash', 'ingested_at'])::VARCHAR]
        FROM raw_transactions
        UNION ALL BY NAME
        SELECT 'labels' AS relation_name, [COLUMNS(*)] FROM address_labels
        UNION ALL BY NAME
        SELECT 'staged' AS relation_name, [COLUMNS('hash|address|value')::VARCHAR] FROM staged
    ) ON COLUMNS(* EXCLUDE relation_name) INTO NAME column_name VALUE boxed
), counted AS (
    SELECT relation_name, column_name, boxed[1] AS value, count(*) AS copies FROM cells GROUP BY ALL
), judged AS (
    SELECT *, if(check_name = 'unique', value IS NOT NULL AND copies > 1, value IS NULL) AS fails
    FROM (SELECT *, unnest(check_names) AS check_name FROM declared)
    LEFT JOIN counted USING (relation_name, column_name)
)
SELECT relation_name, column_name, check_name,
    coalesce(sum(if(check_name = 'unique', 1, copies)) FILTER (fails), 0)::BIGINT AS failures,
    coalesce(sum(copies) FILTER (fails), 0)::BIGINT AS failing_rows, failures = 0 AS passed
FROM judged
GROUP BY relation_name, column_name, check_name
