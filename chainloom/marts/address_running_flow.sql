-- uses: parties
WITH amounts AS (
    SELECT *,
        if(abs(value_eth) < 1e18, value_eth, 0)::VARCHAR::DECIMAL(38, 10) AS moved,
        if(abs(tx_fee_eth) < 1e18, tx_fee_eth, 0)::VARCHAR::DECIMAL(38, 10) AS fee
    FROM parties
), days AS (
    SELECT chain, address, timezone('UTC', block_timestamp)::DATE AS block_date,
        sum(if(side = 'sender', -moved - fee, moved)) AS net_eth
    FROM amounts
    GROUP BY ALL
)
SELECT *, sum(net_eth) OVER (PARTITION BY chain, address ORDER BY block_date) AS running_eth
FROM days
