-- uses: staged
-- Each staged row once for its sender and once for its recipient, where they are known.
SELECT *, 'sender' AS side, from_address AS address, to_address AS counterparty
FROM staged
WHERE from_address <> ''
UNION ALL
SELECT *, 'recipient', to_address, from_address FROM staged WHERE to_address <> ''
