-- uses: staged
SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date, count(*) AS tx_count,
    min(block_number) AS first_block, max(block_number) AS last_block
FROM staged
GROUP BY ALL
