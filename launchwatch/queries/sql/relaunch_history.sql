WITH launched AS (
    SELECT *, ${domain_of product_url} AS domain_key, ${local_day_of created_at} AS local_day
    FROM products LEFT JOIN product_counts USING (product_id)
    WHERE created_at IS NOT NULL AND domain_key IS NOT NULL
)
SELECT
    product_id,
    domain_key,
    row_number() OVER in_order AS launch_number,
    count(*) OVER (PARTITION BY domain_key) AS launches,
    lag(product_id) OVER in_order AS previous_product_id,
    (local_day - lag(local_day) OVER in_order)::INTEGER AS days_since,
    votes_count - lag(votes_count) OVER in_order AS vote_change
FROM launched
WINDOW in_order AS (PARTITION BY domain_key ORDER BY created_at, product_id)
