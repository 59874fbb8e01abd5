-- uses: extract_heads
WITH RECURSIVE blocks AS (
    SELECT DISTINCT ON (chain, block_hash) chain, block_hash, block_number, parent_hash
    FROM extract_heads
    WHERE block_hash IS NOT NULL
    ORDER BY frame_id
), ancestry AS (
    SELECT *, block_number AS descendant_number FROM blocks
    UNION
    SELECT parent.*, child.descendant_number
    FROM ancestry child
    JOIN blocks parent
        ON parent.chain = child.chain AND parent.block_hash = child.parent_hash
        AND parent.block_number = child.block_number - 1
)
SELECT chain, block_hash, block_number, max(descendant_number) AS tip_number,
    tip_number < max(tip_number) OVER (PARTITION BY chain, block_number) AS orphaned
FROM ancestry
GROUP BY chain, block_hash, block_number
