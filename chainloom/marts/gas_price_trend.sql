-- uses: staged
WITH hours AS (
    SELECT chain, floor(epoch(block_timestamp) / 3600) AS hour_no,
        count(*) AS n, sum(gas_price_gwei) AS paid
    FROM staged
    WHERE gas_price_gwei > 0 AND epoch_us(block_timestamp) > 0
    GROUP BY ALL
)
SELECT chain, to_timestamp(hour_no * 3600) AS hour_start, paid / n AS avg_gwei,
    coalesce(sum(n) OVER earlier, 0)::BIGINT AS trailing_count,
    sum(paid) OVER earlier / sum(n) OVER earlier AS trailing_avg_gwei,
    avg_gwei / trailing_avg_gwei AS spike_ratio
FROM hours
WINDOW earlier AS (PARTITION BY chain ORDER BY hour_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
