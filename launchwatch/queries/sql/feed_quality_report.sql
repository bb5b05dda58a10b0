WITH timed AS (
    SELECT *, epoch_us(max(observed_at) OVER (PARTITION BY feed_day ORDER BY seq)) - epoch_us(observed_at) AS lateness
    FROM post_polls
)
SELECT
    feed_day,
    count(*) AS delivered,
    count(DISTINCT seq) AS polls,
    count(DISTINCT seq) FILTER (product_id IS NULL) AS no_product,
    count(DISTINCT seq) FILTER (votes_count IS NULL OR comments_count IS NULL) AS no_counts,
    count(DISTINCT seq) FILTER (observed_at < created_at) AS before_creation,
    count(DISTINCT seq) FILTER (lateness > 3600000000) AS late,
    max(lateness) // 1000000 AS max_late_seconds
FROM timed
GROUP BY feed_day
