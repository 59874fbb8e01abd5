-- uses: stream_drop_resends
SELECT chain, to_timestamp(floor(epoch(block_timestamp) / 60) * 60) AS minute_start,
    count(*) AS tx_count,
    coalesce(sum(value_eth), 0) AS total_value_eth,
    coalesce(sum(tx_fee_eth), 0) AS total_fee_eth
FROM stream_drop_resends
GROUP BY ALL
