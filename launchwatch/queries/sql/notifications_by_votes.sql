SELECT
    row_number() OVER (ORDER BY num_votes DESC NULLS FIRST, product_id NULLS LAST) AS place,
    product_id, num_votes, copies,
    CASE WHEN product_id IS NOT NULL THEN max(num_votes) OVER (PARTITION BY product_id) END AS high_water
FROM ${distinct_notifications}
