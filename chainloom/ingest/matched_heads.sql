-- uses: extract_heads, judged_responses
SELECT h.frame_id, h.chain, h.block_number, h.received_at, r.response_id, r.fetched_at, r.tx_count
FROM extract_heads h
LEFT JOIN judged_responses r
    ON r.outcome = 'ok' AND r.chain = h.chain AND r.block_number = h.block_number
    AND epoch_us(r.fetched_at) - epoch_us(h.received_at) BETWEEN 0 AND 10000000
QUALIFY row_number() OVER (PARTITION BY h.frame_id ORDER BY r.fetched_at, r.response_id) = 1
