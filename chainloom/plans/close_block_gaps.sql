-- uses: block_gap_report
WITH block_responses AS (
    SELECT answer_id AS response_id, chain, answered_at AS fetched_at, block_number, body,
        if(latency_ms > 10000 OR transport_error IS NOT NULL, NULL, http_status) AS http_status
    FROM node_answers
    JOIN block_gap_report USING (chain)
    WHERE block_number BETWEEN first_missing AND last_missing
    QUALIFY answer_id = min(answer_id) OVER (PARTITION BY chain, block_number)
), loaded AS (
    SELECT * FROM raw_transactions
), repaired AS (
    SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM {{backfill_missing_blocks}}
)
SELECT * FROM (
    WITH raw_transactions AS (
        SELECT * FROM repaired
    ), recovered AS (
        SELECT chain, timezone('UTC', block_timestamp)::DATE AS block_date,
            count(*) FILTER (tx_hash NOT IN (SELECT tx_hash FROM loaded)) AS recovered_count
        FROM {{staged}}
        GROUP BY ALL
    )
    SELECT * FROM {{daily_chain_summary}} JOIN recovered USING (chain, block_date)
)
