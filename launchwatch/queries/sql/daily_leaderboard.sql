WITH closing AS (
    SELECT * FROM ${vote_polls}
    WHERE observed_at < ${start_of feed_day + 1}
    QUALIFY row_number() OVER (PARTITION BY feed_day, product_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT
    feed_day,
    row_number() OVER (
        PARTITION BY feed_day ORDER BY votes_count DESC, comments_count DESC NULLS LAST, product_id
    )::INTEGER AS place,
    product_id, product_name, votes_count, comments_count,
    votes_count / nullif(sum(votes_count) OVER (PARTITION BY feed_day), 0) AS vote_share
FROM closing
QUALIFY place <= 10
