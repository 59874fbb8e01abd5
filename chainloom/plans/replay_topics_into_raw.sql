-- uses: stream_load_raw
SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date,
    count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after
FROM (SELECT *, false AS added FROM raw_transactions UNION ALL SELECT *, true FROM stream_load_raw)
GROUP BY ALL
