SELECT DISTINCT
    product_id, num_votes AS notified_votes, product_name, created_at, redirect_url, votes_count, comments_count
FROM products LEFT JOIN product_counts USING (product_id) LEFT JOIN notifications USING (product_id)
WHERE created_at > TIMESTAMPTZ '2024-03-11 07:00:00+00'
