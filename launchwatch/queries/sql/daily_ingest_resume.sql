WITH closing AS (
    SELECT feed_day, product_id, observed_at, seq
    FROM ${polls}
    QUALIFY row_number() OVER (PARTITION BY feed_day, product_id ORDER BY observed_at DESC, seq DESC) = 1
),
effects AS (
    SELECT
        today.feed_day,
        today.product_id,
        count(earlier.seq) = 0 AND today.product_id NOT IN (SELECT product_id FROM products) AS inserted,
        coalesce(bool_and((today.observed_at, today.seq) > (earlier.observed_at, earlier.seq))
            FILTER (earlier.seq IS NOT NULL), true) AS written
    FROM closing AS today
    LEFT JOIN closing AS earlier ON earlier.product_id = today.product_id AND earlier.feed_day < today.feed_day
    GROUP BY today.feed_day, today.product_id
)
SELECT
    feed_day,
    count(DISTINCT seq) AS polls,
    count(DISTINCT seq) FILTER (product_id IS NULL) AS rejected,
    count(DISTINCT product_id) AS products_seen,
    count(DISTINCT product_id) FILTER (inserted) AS products_inserted,
    count(DISTINCT product_id) FILTER (written) AS counts_written
FROM post_polls LEFT JOIN effects USING (feed_day, product_id)
GROUP BY feed_day
