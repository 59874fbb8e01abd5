-- uses: parse_messages
SELECT * FROM parse_messages WHERE block_number IS NOT NULL AND block_timestamp IS NOT NULL
