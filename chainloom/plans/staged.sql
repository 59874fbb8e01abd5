-- The earliest raw row of each hash.
SELECT *
FROM raw_transactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY tx_hash
    ORDER BY block_timestamp, ingested_at NULLS FIRST, chain, block_number,
        from_address NULLS FIRST, to_address NULLS FIRST, value_eth NULLS FIRST,
        gas_limit NULLS FIRST, gas_price_gwei NULLS FIRST, tx_fee_eth NULLS FIRST,
        input_data NULLS FIRST
)
