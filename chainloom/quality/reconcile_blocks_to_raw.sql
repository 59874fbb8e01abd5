-- uses: judged_responses
WITH stored AS (
    SELECT chain, block_number, list(DISTINCT tx_hash) AS hashes FROM raw_transactions GROUP BY ALL
), compared AS (
    SELECT chain, block_number,
        list_distinct(block ->> '$.transactions[*].hash') AS expected,
        coalesce(hashes, []) AS loaded,
        len(list_intersect(expected, loaded)) AS common
    FROM judged_responses
    LEFT JOIN stored USING (chain, block_number)
    WHERE is_last_usable
)
SELECT chain, block_number, len(expected) AS expected_count, len(loaded) AS loaded_count,
    len(expected) - common AS missing_count, len(loaded) - common AS extra_count,
    missing_count = 0 AND extra_count = 0 AS in_sync
FROM compared
