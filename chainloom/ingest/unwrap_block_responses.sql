-- uses: judged_responses
SELECT response_id, chain, block_number, outcome, block ->> 'hash' AS block_hash, tx_count
FROM judged_responses
