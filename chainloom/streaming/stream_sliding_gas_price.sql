-- uses: stream_load_raw
SELECT chain, to_timestamp((floor(epoch(block_timestamp) / 120) - back) * 120) AS window_start,
    count(*) AS row_count, avg(gas_price_gwei) AS avg_gwei,
    min(gas_price_gwei) AS min_gwei, max(gas_price_gwei) AS max_gwei
FROM (SELECT *, unnest(range(5)) AS back FROM stream_load_raw)
WHERE gas_price_gwei > 0 AND epoch_us(block_timestamp) > 0
GROUP BY ALL
