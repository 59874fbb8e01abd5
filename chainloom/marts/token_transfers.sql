-- uses: staged
WITH calls AS (
    SELECT *, lower(input_data) AS call_data,
        [('0x' || digit)::INTEGER FOR digit IN split(call_data[75:138], '')]::HUGEINT[] AS digits
    FROM staged
    WHERE to_address <> '' AND regexp_matches(lower(input_data), '^0xa9059cbb[0-9a-f]{128}')
)
SELECT tx_hash, chain, block_timestamp, to_address AS token, from_address AS sender,
    '0x' || call_data[35:74] AS recipient,
    try(list_reduce(digits, lambda a, b: a * 16 + b)::DECIMAL(38, 0)) AS amount
FROM calls
