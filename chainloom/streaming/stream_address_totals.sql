-- uses: stream_drop_resends
SELECT chain, address,
    count(*) FILTER (sent) AS sent_count,
    count(*) FILTER (NOT sent) AS received_count,
    coalesce(sum(value_eth) FILTER (sent), 0) AS sent_eth,
    coalesce(sum(value_eth) FILTER (NOT sent), 0) AS received_eth,
    max(block_timestamp) AS last_seen
FROM (
    SELECT *, unnest([from_address, to_address]) AS address, unnest([true, false]) AS sent
    FROM stream_drop_resends
)
WHERE address <> ''
GROUP BY chain, address
