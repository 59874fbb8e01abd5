-- uses: judged_responses, block_entries
WITH sums AS (
    SELECT response_id, count(*) AS counted, sum(whole[1]) AS wei, sum(whole[2]) * 21000 AS fee
    FROM block_entries
    WHERE whole[1] < 1_000000000_000000000_000000000 AND whole[2] < 1_000000000_000000000_000000000
    GROUP BY response_id
)
SELECT response_id, chain, block_number, tx_count,
    tx_count - coalesce(counted, 0) AS oversized_count,
    coalesce(wei, 0)::DECIMAL(38, 0) * 0.000000000000000001 AS total_value_eth,
    coalesce(fee, 0)::DECIMAL(38, 0) * 0.000000000000000001 AS total_fee_eth
FROM judged_responses
LEFT JOIN sums USING (response_id)
WHERE outcome = 'ok'
