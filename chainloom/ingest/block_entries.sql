-- uses: judged_responses
-- Each transaction of a usable response. `whole` lists its value, gas price, gas, block number
-- and block time where they fit 108 bits, and `rough` lists them all as doubles.
WITH entries AS (
    SELECT response_id, chain, fetched_at, block -> 'timestamp' AS mined,
        unnest(range(tx_count))::INTEGER AS tx_index,
        unnest(block -> '$.transactions[*]') AS entry
    FROM judged_responses
    WHERE tx_count > 0
), quantities AS (
    SELECT *, [
        regexp_extract(coalesce(item::VARCHAR, ''), '^"(0[xX])?0*([0-9a-fA-F]{1,64})"$', 2)
        FOR item IN [entry['value'], entry['gasPrice'], entry['gas'], entry['blockNumber'], mined]
    ] AS hexes
    FROM entries
), numerals AS (
    SELECT *, [[('0x' || c)::INTEGER FOR c IN split('0' || hex, '')] FOR hex IN hexes] AS digits
    FROM quantities
)
SELECT response_id, tx_index, chain, fetched_at, entry,
    [
        CASE WHEN len(d) <= 28 THEN list_reduce(d[:28]::HUGEINT[], lambda a, b: a * 16 + b) END
        FOR d IN digits
    ] AS whole,
    [list_reduce(d::DOUBLE[], lambda a, b: a * 16 + b) FOR d IN digits] AS rough
FROM numerals
