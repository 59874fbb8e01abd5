-- uses: transfers
WITH RECURSIVE links (address, other) AS (
    SELECT from_address, to_address FROM transfers
    UNION
    SELECT to_address, from_address FROM transfers
), reached (address, component) USING KEY (address) AS (
    SELECT DISTINCT address, address FROM links
    UNION ALL
    SELECT links.other, min(news.component)
    FROM reached news
    JOIN links USING (address)
    JOIN recurring.reached known ON known.address = links.other
    WHERE news.component < known.component
    GROUP BY links.other
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM reached
