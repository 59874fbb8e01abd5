SELECT tx_hash, count(*) AS row_count FROM raw_transactions GROUP BY tx_hash HAVING count(*) > 1
