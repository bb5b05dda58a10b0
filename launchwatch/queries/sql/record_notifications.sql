SELECT notification_id, product_id, num_votes, false AS is_new FROM notifications
UNION ALL
SELECT (SELECT coalesce(max(notification_id), 0) FROM notifications) + row_number() OVER (ORDER BY product_id), *, true
FROM (SELECT product_id, votes_count FROM ${alerts_due} EXCEPT SELECT product_id, num_votes FROM notifications)
