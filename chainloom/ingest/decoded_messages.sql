-- Every topic message with its twelve typed columns and the reason, if any, for setting it aside.
WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text::JSON END AS doc
    FROM texts
), fields AS (
    -- Casting a value's JSON text fails for quoted numbers; the pattern rules out fractions.
    SELECT *,
        try_cast(regexp_extract((doc -> 'block_timestamp')::VARCHAR, '^-?\d+$') AS BIGINT) AS mined,
        try_cast(regexp_extract((doc -> 'ingested_at')::VARCHAR, '^-?\d+$') AS BIGINT) AS sent
    FROM objects
), typed AS (
    SELECT topic, partition_no, offset_no, appended_at, key, value, doc,
        doc ->> 'chain' AS chain,
        doc ->> 'tx_hash' AS tx_hash,
        try_cast(regexp_extract((doc -> 'block_number')::VARCHAR, '^-?\d+$') AS BIGINT)
            AS block_number,
        CASE WHEN mined BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(mined) END
            AS block_timestamp,
        doc ->> 'from_address' AS from_address,
        doc ->> 'to_address' AS to_address,
        try_cast((doc -> 'value_eth')::VARCHAR AS DOUBLE) AS value_eth,
        try_cast(regexp_extract((doc -> 'gas_limit')::VARCHAR, '^-?\d+$') AS BIGINT) AS gas_limit,
        try_cast((doc -> 'gas_price_gwei')::VARCHAR AS DOUBLE) AS gas_price_gwei,
        try_cast((doc -> 'tx_fee_eth')::VARCHAR AS DOUBLE) AS tx_fee_eth,
        doc ->> 'input_data' AS input_data,
        CASE WHEN sent BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(sent) END
            AS ingested_at
    FROM fields
)
SELECT * REPLACE (
        if(isfinite(value_eth), value_eth, NULL) AS value_eth,
        if(isfinite(gas_price_gwei), gas_price_gwei, NULL) AS gas_price_gwei,
        if(isfinite(tx_fee_eth), tx_fee_eth, NULL) AS tx_fee_eth
    ),
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
        WHEN doc IS NULL THEN 'not_object'
        WHEN tx_hash IS NULL THEN 'no_tx_hash'
        WHEN chain IS NULL THEN 'no_chain'
        WHEN block_number IS NULL THEN 'bad_block_number'
        WHEN block_timestamp IS NULL THEN 'bad_block_timestamp'
    END AS reason
FROM typed
