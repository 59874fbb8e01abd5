-- Every response with its outcome, and the block of the usable ones.
WITH bodies AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM block_responses
), judged AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN len(json_keys(doc -> 'result')) > 0 THEN 'ok'
            ELSE 'no_block'
        END AS outcome
    FROM bodies
)
SELECT response_id, chain, block_number, fetched_at, outcome,
    CASE WHEN outcome = 'ok' THEN doc -> 'result' END AS block,
    CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(doc, '$.result.transactions'), 0) END
        ::BIGINT AS tx_count,
    outcome = 'ok' AND 1 = row_number() OVER (
        PARTITION BY chain, block_number, outcome ORDER BY fetched_at DESC, response_id DESC
    ) AS is_last_usable
FROM judged
