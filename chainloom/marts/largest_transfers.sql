-- uses: staged
SELECT chain,
    row_number() OVER (PARTITION BY chain ORDER BY value_eth DESC, tx_hash)::INTEGER AS value_rank,
    tx_hash, block_timestamp, from_address, to_address, value_eth
FROM staged
WHERE value_eth > 0
QUALIFY value_rank <= 100
