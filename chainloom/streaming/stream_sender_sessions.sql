-- uses: stream_load_raw
WITH pauses AS (
    SELECT *, epoch(block_timestamp) - lag(epoch(block_timestamp)) OVER in_order AS paused
    FROM stream_load_raw
    WHERE from_address <> '' AND epoch_us(block_timestamp) > 0
    WINDOW in_order AS (PARTITION BY chain, from_address ORDER BY block_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (paused > 1800) OVER so_far AS session_no
    FROM pauses
    WINDOW so_far AS (PARTITION BY chain, from_address ORDER BY block_timestamp)
)
SELECT chain, from_address, min(block_timestamp) AS session_start,
    max(block_timestamp) AS session_end, count(DISTINCT tx_hash) AS tx_count
FROM numbered
GROUP BY chain, from_address, session_no
