WITH lags AS (
    SELECT chain, block_timestamp, timezone('UTC', ingested_at)::DATE AS ingest_date,
        (floor(epoch(ingested_at)) - floor(epoch(block_timestamp)))::BIGINT AS waited
    FROM raw_transactions
    WHERE ingested_at IS NOT NULL AND epoch_us(block_timestamp) > 0
)
SELECT chain, ingest_date, count(*) AS row_count, count(*) FILTER (waited > 30) AS late_count,
    list(waited ORDER BY waited)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(waited ORDER BY waited)[(count(*) * 99 + 99) // 100] AS p99_seconds,
    max(waited) AS max_seconds, max(block_timestamp) AS newest_block_time
FROM lags
GROUP BY chain, ingest_date
