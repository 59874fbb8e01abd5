-- uses: transfers
WITH RECURSIVE arrivals (address, arrived, hops) AS (
    SELECT address, to_timestamp(0), 0 FROM address_labels WHERE label = 'flagged'
    UNION ALL
    SELECT to_address, min(block_timestamp), hops + 1
    FROM arrivals
    JOIN transfers ON from_address = address AND block_timestamp > arrived
    GROUP BY to_address, hops
)
SELECT address, min(arrived) AS first_reached, min(hops) AS min_hops
FROM arrivals
GROUP BY address
HAVING min(hops) > 0
