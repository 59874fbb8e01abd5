-- uses: judged_responses, resolve_forks
WITH listed AS (
    SELECT DISTINCT chain, block_number, block ->> 'hash' AS block_hash,
        unnest(block ->> '$.transactions[*].hash') AS tx_hash
    FROM judged_responses
), judged AS (
    SELECT listed.*, orphaned
    FROM listed
    LEFT JOIN resolve_forks USING (chain, block_hash)
    WHERE tx_hash <> ''
)
SELECT chain, tx_hash, block_hash, block_number,
    min(block_number) FILTER (NOT orphaned) OVER copies AS reincluded_in,
    min(block_number) FILTER (orphaned IS NULL) OVER copies AS unverified_in
FROM judged
WINDOW copies AS (PARTITION BY chain, tx_hash)
QUALIFY orphaned
