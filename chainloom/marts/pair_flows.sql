-- uses: transfers
SELECT chain,
    least(from_address, to_address) AS address_a,
    greatest(from_address, to_address) AS address_b,
    count(*) FILTER (from_address < to_address) AS a_to_b_count,
    count(*) FILTER (from_address > to_address) AS b_to_a_count,
    coalesce(sum(value_eth) FILTER (from_address < to_address), 0) AS a_to_b_eth,
    coalesce(sum(value_eth) FILTER (from_address > to_address), 0) AS b_to_a_eth,
    max(block_timestamp) AS last_transfer
FROM transfers
GROUP BY 1, 2, 3
