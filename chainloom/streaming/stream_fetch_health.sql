-- uses: matched_heads
SELECT chain, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS head_count, count(*) - count(response_id) AS missed_count,
    avg(wait_ms) AS avg_wait_ms, max(wait_ms) AS max_wait_ms
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(received_at)) / 1000 AS wait_ms FROM matched_heads)
GROUP BY 1, 2
