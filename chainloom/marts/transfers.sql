-- uses: staged
-- The staged rows that move ether between two different parties.
SELECT *
FROM staged
WHERE value_eth > 0 AND from_address <> '' AND to_address <> '' AND from_address <> to_address
