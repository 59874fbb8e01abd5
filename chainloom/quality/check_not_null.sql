SELECT column_name, chain, tx_hash, block_number
FROM (
    SELECT chain, tx_hash, block_number, to_json(r) AS cells, unnest(json_keys(cells)) AS column_name
    FROM raw_transactions r
)
WHERE (cells ->> column_name) IS NULL
