-- uses: staged
WITH senders AS (
    SELECT chain, sum(value_eth) AS sent,
        row_number() OVER (PARTITION BY chain ORDER BY sum(value_eth)) AS place,
        count(*) OVER (PARTITION BY chain) AS n
    FROM staged
    WHERE value_eth > 0 AND from_address <> ''
    GROUP BY chain, from_address
)
SELECT chain, n AS sender_count, sum(sent) AS total_value_eth,
    sum(sent) FILTER (place > n - ceil(n / 100)) / sum(sent) AS top_percent_share,
    sum((2 * place - n - 1) * sent) / (n * sum(sent)) AS gini
FROM senders
GROUP BY chain, n
