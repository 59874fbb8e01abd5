-- uses: judged_responses, normalise_transactions
SELECT * EXCLUDE (response_id, tx_index) REPLACE (
    to_timestamp(block_timestamp) AS block_timestamp, to_timestamp(ingested_at) AS ingested_at
)
FROM normalise_transactions
WHERE tx_hash IS NOT NULL AND block_number IS NOT NULL AND block_timestamp <= 253402300799
    AND response_id IN (
        SELECT response_id
        FROM judged_responses
        ANTI JOIN raw_transactions USING (chain, block_number)
        WHERE is_last_usable
    )
