SELECT 'product' AS side, product_id AS item_id, product_url AS url, ${site_of product_url} AS domain_key FROM products
UNION ALL
SELECT 'company', company_id, url, ${domain_of url}
FROM (SELECT company_id, ${object_of doc} ->> 'company_url' AS url FROM companies)
