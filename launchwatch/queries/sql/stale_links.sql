SELECT DISTINCT
    product_id,
    company_id,
    ${domain_of product_url} AS product_domain,
    ${domain_of company_url} AS company_domain,
    CASE
        WHEN outcome IS NULL THEN 'unknown_company'
        WHEN product_domain IS NULL OR company_domain IS NULL THEN 'no_domain'
        ELSE 'other_domain'
    END AS reason
FROM product_links JOIN products USING (product_id) LEFT JOIN ${upsert_companies} USING (company_id)
WHERE company_id IS NOT NULL AND (product_domain = company_domain) IS NOT TRUE
