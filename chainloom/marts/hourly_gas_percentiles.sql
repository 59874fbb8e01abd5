-- uses: staged
SELECT chain, time_bucket(INTERVAL 1 HOUR, block_timestamp, 'UTC') AS hour_start,
    count(*) AS tx_count, min(gas_price_gwei) AS min_gwei,
    quantile_cont(gas_price_gwei, 0.1) AS p10_gwei,
    quantile_cont(gas_price_gwei, 0.5) AS p50_gwei,
    quantile_cont(gas_price_gwei, 0.9) AS p90_gwei,
    max(gas_price_gwei) AS max_gwei
FROM staged
WHERE gas_price_gwei IS NOT NULL
GROUP BY ALL
