-- uses: staged
SELECT from_address AS address,
    count(*) FILTER (chain = 'ethereum') AS ethereum_count,
    count(*) FILTER (chain = 'base') AS base_count,
    min(block_timestamp) FILTER (chain = 'ethereum') AS ethereum_first,
    min(block_timestamp) FILTER (chain = 'base') AS base_first,
    CASE
        WHEN ethereum_first < base_first THEN 'ethereum'
        WHEN ethereum_first > base_first THEN 'base'
        ELSE 'both'
    END AS first_chain
FROM staged
WHERE from_address <> '' AND epoch_us(block_timestamp) > 0
GROUP BY from_address
HAVING ethereum_count > 0 AND base_count > 0
