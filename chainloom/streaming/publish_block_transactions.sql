-- uses: matched_heads, normalise_transactions
SELECT if(t.chain = 'base', 'base_raw_transactions', 'eth_raw_transactions') AS topic,
    nullif(tx_hash, '') AS message_key,
    t.* EXCLUDE (response_id, tx_index)
FROM matched_heads
JOIN normalise_transactions t USING (response_id)
WHERE t.chain IN ('ethereum', 'base')
