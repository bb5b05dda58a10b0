WITH paused AS (
    SELECT *, epoch_us(observed_at)
        - epoch_us(lag(observed_at) OVER (PARTITION BY product_id ORDER BY observed_at, seq)) AS pause
    FROM ${polls}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10800000000) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS stretch
    FROM paused
)
SELECT
    product_id, min(observed_at) AS first_observed, max(observed_at) AS last_observed,
    count(*) AS polls, max(votes_count) AS peak_votes
FROM numbered
GROUP BY product_id, stretch
