-- uses: staged
SELECT sha256(lower(input_data)) AS code_digest, length(lower(input_data)) AS code_chars,
    count(*) AS deployment_count,
    count(DISTINCT nullif(from_address, '')) AS deployer_count,
    count(DISTINCT chain) AS chain_count,
    first(tx_hash ORDER BY block_timestamp, tx_hash) AS first_tx_hash
FROM staged
WHERE to_address = '' AND length(input_data) > 2
GROUP BY ALL
