-- uses: staged
WITH visits AS (
    SELECT DISTINCT chain, from_address,
        date_trunc('week', timezone('UTC', block_timestamp))::DATE AS visited,
        min(visited) OVER (PARTITION BY chain, from_address) AS cohort_week
    FROM staged
    WHERE from_address <> '' AND epoch_us(block_timestamp) > 0
), cohorts AS (
    SELECT chain, cohort_week, count(DISTINCT from_address) AS cohort_size FROM visits GROUP BY ALL
)
SELECT chain, cohort_week, ((visited - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS active_senders, cohort_size, count(*) / cohort_size AS retention
FROM visits
JOIN cohorts USING (chain, cohort_week)
GROUP BY 1, 2, 3, 5
