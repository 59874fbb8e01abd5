SELECT tx_hash, count(*) AS copies, count(DISTINCT r) AS versions,
    CASE
        WHEN count(DISTINCT chain) > 1 THEN 'cross_chain'
        WHEN count(DISTINCT block_number) > 1 THEN 'reincluded'
        WHEN count(DISTINCT r) = 1 THEN 'replayed'
        WHEN count(DISTINCT struct_update(r, ingested_at := 0)) = 1 THEN 'resent'
        ELSE 'conflict'
    END AS cause,
    min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM raw_transactions r
GROUP BY tx_hash
HAVING count(*) > 1
