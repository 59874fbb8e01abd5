-- uses: staged, stream_load_raw
SELECT * EXCLUDE (is_new),
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN bool_and(is_new) OVER (PARTITION BY tx_hash) THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM (SELECT *, false AS is_new FROM staged UNION ALL SELECT *, true FROM stream_load_raw)
QUALIFY 1 = row_number() OVER (
    PARTITION BY tx_hash
    ORDER BY block_timestamp, ingested_at NULLS FIRST, chain, block_number,
        from_address NULLS FIRST, to_address NULLS FIRST, value_eth NULLS FIRST,
        gas_limit NULLS FIRST, gas_price_gwei NULLS FIRST, tx_fee_eth NULLS FIRST,
        input_data NULLS FIRST, is_new
)
