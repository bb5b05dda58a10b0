WITH compared AS (
    SELECT
        *,
        lag(votes_count) OVER in_order AS votes_before,
        max(votes_count) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_before
    FROM ${vote_polls}
    WINDOW in_order AS (PARTITION BY product_id ORDER BY observed_at, seq)
)
SELECT
    seq, product_id, observed_at, votes_count, votes_before - votes_count AS votes_lost, peak_before,
    ${tier_of votes_before} IS DISTINCT FROM ${tier_of votes_count} AS lost_tier
FROM compared
WHERE votes_count < votes_before
