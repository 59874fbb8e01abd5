-- uses: staged
SELECT chain, block_date, kind, count(*) AS tx_count,
    count(DISTINCT nullif(from_address, '')) AS sender_count,
    coalesce(sum(value_eth), 0) AS total_value_eth
FROM (
    SELECT *, timezone('UTC', block_timestamp)::DATE AS block_date,
        CASE
            WHEN to_address = '' THEN 'creation'
            WHEN to_address IS NULL OR input_data IS NULL THEN 'unknown'
            WHEN input_data IN ('0x', '') THEN 'transfer'
            ELSE 'call'
        END AS kind
    FROM staged
)
GROUP BY CUBE (chain, block_date, kind)
HAVING count(*) > 0
