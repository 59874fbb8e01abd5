-- uses: staged
SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date, count(*) AS tx_count,
    count(DISTINCT block_number) AS block_count,
    count(DISTINCT nullif(from_address, '')) AS sender_count,
    count(DISTINCT nullif(to_address, '')) AS recipient_count,
    coalesce(sum(value_eth), 0) AS total_value_eth,
    coalesce(sum(tx_fee_eth), 0) AS total_fee_eth,
    avg(gas_price_gwei) AS avg_gas_price_gwei
FROM staged
GROUP BY ALL
