-- uses: extract_heads
SELECT frame_id, chain, block_number, lag(block_number) OVER feed AS previous_number,
    CASE
        WHEN previous_number IS NULL THEN 'first'
        WHEN block_number - previous_number = 1 THEN 'next'
        WHEN block_number > previous_number THEN 'jump'
        WHEN block_number = previous_number
            AND block_hash IS NOT DISTINCT FROM lag(block_hash) OVER feed THEN 'repeat'
        ELSE 'rewind'
    END AS movement
FROM extract_heads
WINDOW feed AS (PARTITION BY chain ORDER BY received_at, frame_id)
