-- uses: decoded_messages
SELECT topic, to_timestamp(floor(epoch(appended_at) / 30) * 30) AS interval_start,
    count(*) AS message_count,
    count(*) FILTER (reason NOT LIKE 'bad_block_%') AS dropped_count,
    count(*) FILTER (reason LIKE 'bad_block_%') AS rejected_count,
    count(*) FILTER (reason IS NULL) AS loaded_count,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM decoded_messages
GROUP BY 1, 2
