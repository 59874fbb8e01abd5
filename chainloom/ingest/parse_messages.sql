-- uses: decoded_messages
SELECT * EXCLUDE (topic, partition_no, offset_no, appended_at, key, value, doc, reason)
FROM decoded_messages
WHERE chain IS NOT NULL AND tx_hash IS NOT NULL
