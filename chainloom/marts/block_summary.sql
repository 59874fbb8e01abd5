-- uses: staged
WITH blocks AS (
    SELECT chain, block_number, max(block_timestamp) AS block_time, count(*) AS tx_count,
        coalesce(sum(value_eth), 0) AS total_value_eth,
        coalesce(sum(gas_limit), 0)::DECIMAL(38, 0) AS total_gas_limit,
        min(gas_price_gwei) AS min_gwei, max(gas_price_gwei) AS max_gwei
    FROM staged
    WHERE block_number > 0
    GROUP BY ALL
)
SELECT b.*,
    CASE WHEN epoch_us(b.block_time) > 0 AND epoch_us(p.block_time) > 0
        THEN (floor(epoch(b.block_time)) - floor(epoch(p.block_time)))::BIGINT
    END AS seconds_since_previous
FROM blocks b
LEFT JOIN blocks p ON p.chain = b.chain AND p.block_number = b.block_number - 1
