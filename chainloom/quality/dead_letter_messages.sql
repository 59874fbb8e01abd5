-- uses: decoded_messages
SELECT topic, partition_no, offset_no, reason, octet_length(value) AS value_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
