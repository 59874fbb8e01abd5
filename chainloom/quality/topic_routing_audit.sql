-- uses: decoded_messages
SELECT topic, partition_no, count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    count(*) FILTER (parsed) AS parsed_count,
    count(*) FILTER (
        parsed
        AND NOT (chain = 'ethereum' AND topic = 'eth_raw_transactions')
        AND NOT (chain = 'base' AND topic = 'base_raw_transactions')
    ) AS wrong_topic,
    count(*) FILTER (parsed AND key IS DISTINCT FROM encode(nullif(tx_hash, ''))) AS wrong_key
FROM (SELECT *, chain IS NOT NULL AND tx_hash IS NOT NULL AS parsed FROM decoded_messages)
GROUP BY topic, partition_no
