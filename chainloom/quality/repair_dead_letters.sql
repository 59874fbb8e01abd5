-- uses: decoded_messages
WITH fields AS (
    SELECT topic, partition_no, offset_no, reason, lower(field.key) AS name,
        field.value ->> '$' AS text,
        try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT) AS whole,
        try_cast(regexp_extract(text, '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS number,
        [
            to_timestamp(seconds) FOR seconds IN [whole, floor(whole / 1000)]
            IF seconds BETWEEN -62135596800 AND 253402300799
        ][1] AS instant
    FROM decoded_messages, json_each(doc) AS field
    WHERE reason IS NOT NULL
    QUALIFY field.id = max(field.id) OVER (PARTITION BY topic, partition_no, offset_no, name)
), rebuilt AS (
    SELECT topic, partition_no, offset_no, reason,
        max(text) FILTER (name = 'chain') AS chain,
        max(text) FILTER (name = 'tx_hash') AS tx_hash,
        max(whole) FILTER (name = 'block_number') AS block_number,
        max(instant) FILTER (name = 'block_timestamp') AS block_timestamp,
        max(text) FILTER (name = 'from_address') AS from_address,
        max(text) FILTER (name = 'to_address') AS to_address,
        max(number) FILTER (name = 'value_eth') AS value_eth,
        max(whole) FILTER (name = 'gas_limit') AS gas_limit,
        max(number) FILTER (name = 'gas_price_gwei') AS gas_price_gwei,
        max(number) FILTER (name = 'tx_fee_eth') AS tx_fee_eth,
        max(text) FILTER (name = 'input_data') AS input_data,
        max(instant) FILTER (name = 'ingested_at') AS ingested_at
    FROM fields
    GROUP BY ALL
)
SELECT *
FROM rebuilt
WHERE chain IS NOT NULL AND tx_hash IS NOT NULL
    AND block_number IS NOT NULL AND block_timestamp IS NOT NULL
