-- uses: publish_block_transactions
SELECT * EXCLUDE (topic, message_key) REPLACE (
    to_timestamp(block_timestamp) AS block_timestamp, to_timestamp(ingested_at) AS ingested_at
)
FROM publish_block_transactions
WHERE tx_hash IS NOT NULL AND block_number IS NOT NULL AND block_timestamp <= 253402300799
QUALIFY 1 = row_number() OVER (
    PARTITION BY tx_hash
    ORDER BY block_timestamp, ingested_at, chain, block_number,
        from_address NULLS FIRST, to_address NULLS FIRST, value_eth NULLS FIRST,
        gas_limit NULLS FIRST, gas_price_gwei NULLS FIRST, tx_fee_eth NULLS FIRST,
        input_data NULLS FIRST
)
