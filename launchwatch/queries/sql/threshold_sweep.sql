WITH peaks AS (SELECT feed_day, product_id, max(votes_count) AS peak FROM ${vote_polls} GROUP BY ALL),
sized AS (
    SELECT feed_day, product_id, peak, count(handle) AS audience
    FROM peaks LEFT JOIN ${recipients} USING (product_id)
    GROUP BY ALL
)
SELECT
    feed_day,
    threshold,
    count(*) FILTER (peak > threshold) AS products,
    count(*) FILTER (peak > threshold) / count(*) AS product_share,
    coalesce(sum(audience) FILTER (peak > threshold), 0)::BIGINT AS messages
FROM (SELECT *, unnest(generate_series(25, 500, 25)) AS threshold FROM sized)
GROUP BY feed_day, threshold
