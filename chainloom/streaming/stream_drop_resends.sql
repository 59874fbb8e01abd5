-- uses: stream_load_raw
-- Where copies arrive in different batches, the job keeps the first batch's ingested_at instead.
SELECT * EXCLUDE (ingested_at), min(ingested_at) AS ingested_at FROM stream_load_raw GROUP BY ALL
