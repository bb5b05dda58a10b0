SELECT
    product_id,
    if(polled.seq IS NULL, stored.votes_count, polled.votes_count) AS votes_count,
    if(polled.seq IS NULL, stored.comments_count, polled.comments_count) AS comments_count,
    stored.votes_count AS previous_votes,
    CASE
        WHEN stored.product_id IS NULL THEN 'inserted'
        WHEN polled.seq IS NULL THEN 'kept'
        WHEN stored.votes_count IS DISTINCT FROM polled.votes_count THEN 'changed'
        WHEN stored.comments_count IS DISTINCT FROM polled.comments_count THEN 'changed'
        ELSE 'unchanged'
    END AS outcome
FROM product_counts AS stored FULL JOIN ${latest_polls} AS polled USING (product_id)
