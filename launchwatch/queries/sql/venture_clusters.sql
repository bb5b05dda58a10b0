WITH ties AS (
    SELECT product_id AS item, 'domain ' || ${domain_of product_url} AS tie FROM products
    UNION
    SELECT product_id, 'company ' || company_id FROM product_links SEMI JOIN products USING (product_id)
)
SELECT item AS product_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
FROM ${components_of ties}
