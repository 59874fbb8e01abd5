-- uses: parties
SELECT chain, block_date, side,
    row_number() OVER (
        PARTITION BY chain, block_date, side ORDER BY tx_count DESC, address
    )::INTEGER AS address_rank,
    address, tx_count, total_value_eth
FROM (
    SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date, side, address,
        count(*) AS tx_count, coalesce(sum(value_eth), 0) AS total_value_eth
    FROM parties
    GROUP BY ALL
)
QUALIFY address_rank <= 10
