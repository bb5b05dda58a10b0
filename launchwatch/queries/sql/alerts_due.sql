SELECT product_id, product_name, votes_count, ${tier_of votes_count} AS tier, coalesce(recorded, 0) AS notified_votes
FROM ${products_today}
JOIN product_counts USING (product_id)
LEFT JOIN (SELECT product_id, max(num_votes) AS recorded FROM notifications GROUP BY product_id) USING (product_id)
WHERE tier > notified_votes
