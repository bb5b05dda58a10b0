WITH misses AS (
    SELECT product_id, ${domain_of product_url} AS domain_key
    FROM products
    WHERE product_id IN (SELECT product_id FROM product_links GROUP BY product_id HAVING bool_and(company_id IS NULL))
)
SELECT product_id, company_id, domain_key, count(*) OVER (PARTITION BY product_id) AS candidates
FROM misses
JOIN (SELECT company_id, ${domain_of company_url} AS domain_key FROM ${upsert_companies}) USING (domain_key)
