-- uses: matched_heads
SELECT frame_id, chain, block_number, response_id, tx_count, response_id IS NULL AS missed
FROM matched_heads
