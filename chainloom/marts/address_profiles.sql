-- uses: parties
SELECT chain, address,
    count(*) FILTER (side = 'sender') AS sent_count,
    count(*) FILTER (side = 'recipient') AS received_count,
    coalesce(sum(value_eth) FILTER (side = 'sender'), 0) AS sent_eth,
    coalesce(sum(value_eth) FILTER (side = 'recipient'), 0) AS received_eth,
    coalesce(sum(tx_fee_eth) FILTER (side = 'sender'), 0) AS fees_eth,
    count(DISTINCT counterparty) FILTER (counterparty NOT IN ('', address)) AS counterparty_count,
    min(block_timestamp) FILTER (epoch_us(block_timestamp) > 0) AS first_seen,
    max(block_timestamp) FILTER (epoch_us(block_timestamp) > 0) AS last_seen
FROM parties
GROUP BY chain, address
