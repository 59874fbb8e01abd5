-- uses: extract_heads, judged_responses, normalise_transactions
WITH heads AS (
    SELECT *
    FROM extract_heads
    WHERE block_hash IS NOT NULL
    QUALIFY block_hash = first_value(block_hash) OVER (
        PARTITION BY chain, block_number ORDER BY received_at DESC, frame_id DESC
    )
), contents AS (
    SELECT block_number AS height, block_hash, response_id
    FROM heads
    JOIN judged_responses USING (chain, block_number)
    WHERE block_hash = (block ->> 'hash')
        AND fetched_at BETWEEN received_at AND received_at + INTERVAL 10 SECONDS
    QUALIFY 1 = row_number() OVER (PARTITION BY chain, block_number ORDER BY fetched_at, response_id)
)
SELECT chain, height, block_hash, entries.* EXCLUDE (response_id, chain)
FROM contents
JOIN normalise_transactions AS entries USING (response_id)
