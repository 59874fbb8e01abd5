-- uses: staged
WITH paying AS (
    SELECT * FROM staged WHERE tx_fee_eth > 0 AND epoch_us(block_timestamp) > 0
), ethereum AS (
    SELECT block_timestamp AS ethereum_time, avg(tx_fee_eth) AS ethereum_fee_eth
    FROM paying
    WHERE chain = 'ethereum'
    GROUP BY ALL
)
SELECT tx_hash, block_timestamp, tx_fee_eth, ethereum_time, ethereum_fee_eth,
    ethereum_fee_eth / tx_fee_eth AS fee_ratio
FROM paying
ASOF LEFT JOIN ethereum ON block_timestamp >= ethereum_time
WHERE chain = 'base'
