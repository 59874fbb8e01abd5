-- uses: rebuild_staged_table, merge_staged_increment
SELECT refreshed.*, coalesce(before.tx_count, 0) AS tx_count_before
FROM (
    SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date, count(*) AS tx_count,
        coalesce(sum(value_eth), 0) AS total_value_eth,
        coalesce(sum(tx_fee_eth), 0) AS total_fee_eth
    FROM merge_staged_increment
    GROUP BY ALL
) refreshed
LEFT JOIN rebuild_staged_table before USING (chain, block_date)
