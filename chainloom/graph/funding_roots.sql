-- uses: transfers
WITH RECURSIVE timed AS (
    SELECT * FROM transfers WHERE epoch_us(block_timestamp) > 0
), first_in AS (
    SELECT DISTINCT ON (to_address) to_address AS address, from_address, block_timestamp AS paid
    FROM timed
    ORDER BY block_timestamp, tx_hash
), first_out AS (
    SELECT from_address AS address, min(block_timestamp) AS sent FROM timed GROUP BY ALL
), funders AS (
    SELECT address, CASE WHEN sent IS NULL OR sent > paid THEN from_address END AS funder
    FROM first_in
    FULL JOIN first_out USING (address)
), families AS (
    SELECT *, address AS root_address, 0 AS depth FROM funders WHERE funder IS NULL
    UNION ALL
    SELECT child.*, root_address, depth + 1
    FROM families parent
    JOIN funders child ON child.funder = parent.address
)
SELECT *, count(*) OVER (PARTITION BY root_address) AS family_size FROM families
