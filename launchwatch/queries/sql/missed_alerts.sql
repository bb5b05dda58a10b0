WITH peaks AS (
    SELECT product_id, max(votes_count) AS peak_votes
    FROM ${vote_polls}
    WHERE created_at > ${midnight_before observed_at}
    GROUP BY product_id
)
SELECT
    product_id,
    peak_votes,
    coalesce(${tier_of peak_votes}, 0) AS earned_tier,
    coalesce(recorded, 0) AS notified_votes,
    coalesce(${tier_of recorded}, 0) AS alerted_tier,
    notified_votes >= earned_tier AS blocked
FROM peaks
LEFT JOIN (SELECT product_id, max(num_votes) AS recorded FROM notifications GROUP BY product_id) USING (product_id)
WHERE earned_tier > alerted_tier
