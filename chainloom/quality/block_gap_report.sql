SELECT chain, previous + 1 AS first_missing, block_number - 1 AS last_missing,
    block_number - previous - 1 AS missing_count
FROM (
    SELECT *, lag(block_number) OVER (PARTITION BY chain ORDER BY block_number) AS previous
    FROM raw_transactions
    WHERE block_number > 0
)
WHERE block_number - previous > 1
