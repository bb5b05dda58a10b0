SELECT DISTINCT
    product_id, num_votes AS notified_votes, ${local_day_of created_at} AS local_day,
    ${start_of local_day} AS day_start, votes_count, comments_count
FROM ${products_since_yesterday} LEFT JOIN product_counts USING (product_id) LEFT JOIN notifications USING (product_id)
