SELECT product_id, max(num_votes) AS notified_votes
FROM notifications
WHERE product_id IS NOT NULL AND num_votes IS NOT NULL
GROUP BY product_id
