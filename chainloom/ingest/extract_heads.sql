WITH frames AS (
    SELECT *, try_cast(frame AS JSON) -> '$.params.result' AS head FROM head_frames
), numbered AS (
    SELECT *, regexp_extract((head -> 'number')::VARCHAR, '^"(0[xX])?0*([0-9a-fA-F]+)"$', 2) AS hex
    FROM frames
)
SELECT frame_id, chain, received_at, try_cast('0x' || hex AS BIGINT) AS block_number,
    head ->> 'hash' AS block_hash, head ->> 'parentHash' AS parent_hash
FROM numbered
WHERE hex <> '' AND block_number >= 0
