-- uses: block_entries
SELECT response_id, tx_index, chain,
    entry ->> 'hash' AS tx_hash,
    try_cast(whole[4] AS BIGINT) AS block_number,
    try_cast(whole[5] AS BIGINT) AS block_timestamp,
    lower(coalesce(entry ->> 'from', '')) AS from_address,
    lower(coalesce(entry ->> 'to', '')) AS to_address,
    printf('%.10f', coalesce(whole[1]::DOUBLE, rough[1]) / 1e18)::DOUBLE AS value_eth,
    try_cast(whole[3] AS BIGINT) AS gas_limit,
    printf('%.4f', coalesce(whole[2]::DOUBLE, rough[2]) / 1e9)::DOUBLE AS gas_price_gwei,
    printf('%.10f', coalesce((whole[2] * 21000)::DOUBLE, rough[2] * 21000) / 1e18)::DOUBLE
        AS tx_fee_eth,
    CASE WHEN json_exists(entry, '$.input') THEN entry ->> 'input' ELSE '0x' END AS input_data,
    floor(epoch(fetched_at))::BIGINT AS ingested_at
FROM block_entries
