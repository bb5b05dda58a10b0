SELECT
    'url' AS stage, product_id AS item_id, redirect_url AS request_key,
    EXISTS (SELECT 1 FROM link_lookups WHERE service = 'redirect' AND request_url = redirect_url) AS ready
FROM ${insert_new_products}
WHERE NOT url_attempted
UNION ALL
SELECT 'company', product_id, product_url, EXISTS (SELECT 1 FROM searches WHERE search_text = product_url)
FROM ${products_pending_company}
UNION ALL
SELECT 'stakeholders', company_id, company_id::VARCHAR, company_id IN (SELECT company_id FROM company_roles)
FROM ${companies_pending_stakeholders}
