SELECT
    product_id, is_new, product_name, created_at, redirect_url,
    CASE WHEN url_attempted OR request_url IS NULL THEN product_url ELSE origin END AS product_url,
    url_attempted OR request_url IS NOT NULL AS url_attempted,
    votes_count, comments_count
FROM ${insert_new_products}
LEFT JOIN ${upsert_counts} USING (product_id)
LEFT JOIN ${url_origins} ON request_url = redirect_url
