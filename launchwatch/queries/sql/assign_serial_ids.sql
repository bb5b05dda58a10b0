SELECT
    product_id,
    (SELECT coalesce(max(link_id), 0) FROM product_links) + row_number() OVER (ORDER BY product_id) AS link_id
FROM ${products_pending_company}
