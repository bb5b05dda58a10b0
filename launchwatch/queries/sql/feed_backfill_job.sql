WITH posts AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id ORDER BY observed_at, seq, post_index) AS turn,
        count(*) OVER (PARTITION BY product_id) AS turns
    FROM ${archived_posts}
    WHERE product_id IS NOT NULL
),
listed AS (
    SELECT product_id, false AS is_new, product_name, created_at, launch_day, redirect_url, product_url, url_attempted
    FROM products
    UNION ALL
    SELECT product_id, true, product_name, created_at, launch_day, redirect_url, NULL, false
    FROM posts ANTI JOIN products USING (product_id)
    WHERE turn = 1
)
SELECT
    product_id, is_new, product_name, created_at, launch_day, redirect_url,
    CASE WHEN url_attempted OR request_url IS NULL THEN product_url ELSE origin END AS product_url,
    url_attempted OR request_url IS NOT NULL AS url_attempted,
    votes_count, comments_count
FROM listed
JOIN (SELECT product_id, votes_count, comments_count FROM posts WHERE turn = turns) USING (product_id)
LEFT JOIN ${url_origins} ON request_url = redirect_url
