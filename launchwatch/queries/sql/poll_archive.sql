SELECT
    feed_day,
    (DATE '2024-03-11' - feed_day)::INTEGER AS days_ago,
    count(DISTINCT seq) AS polls,
    count(DISTINCT product_id) AS products,
    min(observed_at) AS first_observed,
    max(observed_at) AS last_observed
FROM post_polls
GROUP BY feed_day
