SELECT topic, partition_no, previous + 1 AS first_missing, offset_no - 1 AS last_missing,
    offset_no - previous - 1 AS missing_count
FROM (
    SELECT *, lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS previous
    FROM topic_messages
)
WHERE offset_no - previous > 1
