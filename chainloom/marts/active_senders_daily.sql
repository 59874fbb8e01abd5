-- uses: staged
WITH visits AS (
    SELECT DISTINCT chain, from_address, timezone('UTC', block_timestamp)::DATE AS visited,
        min(visited) OVER (PARTITION BY chain, from_address) AS first_visit
    FROM staged
    WHERE from_address <> '' AND epoch_us(block_timestamp) > 0
)
SELECT chain, block_date,
    count(*) FILTER (visited = block_date) AS active_senders,
    count(*) FILTER (first_visit = block_date) AS new_senders,
    count(DISTINCT from_address) AS active_senders_7d
FROM (SELECT DISTINCT chain, visited AS block_date FROM visits)
JOIN visits USING (chain)
WHERE visited BETWEEN block_date - 6 AND block_date
GROUP BY chain, block_date
