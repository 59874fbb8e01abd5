-- uses: staged
SELECT chain, to_address AS contract, lower(input_data)[:10] AS selector, count(*) AS call_count,
    count(DISTINCT nullif(from_address, '')) AS caller_count,
    avg(gas_limit) AS avg_gas_limit,
    count(*) / sum(count(*)) OVER (PARTITION BY chain, to_address) AS call_share
FROM staged
WHERE to_address <> '' AND regexp_matches(lower(input_data), '^0x[0-9a-f]{8}')
GROUP BY 1, 2, 3
