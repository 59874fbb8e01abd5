SELECT *
FROM raw_transactions
QUALIFY 1 = row_number() OVER (
    PARTITION BY chain, tx_hash
    ORDER BY block_timestamp DESC, block_number DESC, ingested_at NULLS FIRST,
        from_address NULLS FIRST, to_address NULLS FIRST, value_eth NULLS FIRST,
        gas_limit NULLS FIRST, gas_price_gwei NULLS FIRST, tx_fee_eth NULLS FIRST,
        input_data NULLS FIRST
)
