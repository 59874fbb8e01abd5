-- uses: staged
-- Numbers of any size can be added but not multiplied, so a word is read by doubling, bit by bit.
WITH calls AS (
    SELECT *, '0x' || lower(input_data)[35:74] AS recipient,
        list_reduce(
            split(unhex(input_data[75:138])::BIT::VARCHAR, '')::BIGNUM[],
            lambda a, b: a + a + b
        ) AS amount
    FROM staged
    WHERE to_address <> '' AND regexp_matches(lower(input_data), '^0xa9059cbb[0-9a-f]{128}')
), moves AS (
    SELECT chain, to_address AS token, block_timestamp,
        unnest([from_address, recipient]) AS address, unnest([0::BIGNUM - amount, amount]) AS change
    FROM calls
)
SELECT chain, token, address, count(*) AS transfer_count, sum(change)::VARCHAR AS net_amount,
    max(block_timestamp) AS last_transfer
FROM moves
WHERE address <> ''
GROUP BY ALL
