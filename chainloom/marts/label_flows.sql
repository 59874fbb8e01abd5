-- uses: transfers
SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date,
    coalesce(payer.label, 'unlabelled') AS from_label,
    coalesce(payee.label, 'unlabelled') AS to_label,
    count(*) AS transfer_count, sum(value_eth) AS total_value_eth
FROM transfers
LEFT JOIN address_labels payer ON payer.address = from_address
LEFT JOIN address_labels payee ON payee.address = to_address
GROUP BY ALL
