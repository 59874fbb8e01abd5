-- uses: decoded_messages
SELECT topic, field_name,
    CASE json_type(doc, '$."' || field_name || '"')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS json_type,
    count(*) AS message_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
    field_name IN (
        'chain', 'tx_hash', 'block_number', 'block_timestamp', 'from_address', 'to_address',
        'value_eth', 'gas_limit', 'gas_price_gwei', 'tx_fee_eth', 'input_data', 'ingested_at'
    ) AS declared
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM decoded_messages)
GROUP BY ALL
