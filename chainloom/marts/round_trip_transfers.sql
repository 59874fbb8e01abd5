-- uses: transfers
SELECT t.tx_hash, t.chain, t.value_eth,
    r.tx_hash AS return_tx_hash, r.value_eth AS return_value_eth,
    (floor(epoch(r.block_timestamp)) - floor(epoch(t.block_timestamp)))::BIGINT AS seconds_apart
FROM transfers t
JOIN transfers r
    ON r.chain = t.chain AND r.from_address = t.to_address AND r.to_address = t.from_address
WHERE epoch_us(t.block_timestamp) > 0
    AND epoch_us(r.block_timestamp) - epoch_us(t.block_timestamp) BETWEEN 1 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY t.tx_hash ORDER BY r.block_timestamp, r.tx_hash) = 1
