-- uses: stream_load_raw
-- Where an alert's rows arrive in different batches, the job describes it by the first batch's.
SELECT DISTINCT ON (chain, tx_hash, side, address)
    chain, tx_hash, side, address, block_number, value_eth
FROM (
    SELECT *, unnest([from_address, to_address]) AS address, unnest(['sender', 'recipient']) AS side
    FROM stream_load_raw
)
JOIN address_labels USING (address)
WHERE label = 'flagged'
ORDER BY block_number, value_eth NULLS FIRST
