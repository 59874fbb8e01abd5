WITH verdicts AS (
    SELECT chain = 'ethereum' OR chain = 'base' AS chain,
        regexp_full_match(tx_hash, '0x[0-9a-f]{64}') AS tx_hash,
        regexp_full_match(from_address, '0x[0-9a-f]{40}') AS from_address,
        regexp_full_match(to_address, '(0x[0-9a-f]{40})?') AS to_address,
        block_number > 0 AS block_number,
        epoch_us(r.block_timestamp) > 0 AS block_timestamp,
        ingested_at >= r.block_timestamp AS ingested_at,
        abs(tx_fee_eth - gas_price_gwei * 21000 / 1e9) <= 2e-9 AS tx_fee_eth
    FROM raw_transactions r
)
SELECT rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS failures
FROM verdicts UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(*)))
GROUP BY rule_name
