SELECT product_id, num_votes, count(*) AS copies FROM notifications GROUP BY ALL
