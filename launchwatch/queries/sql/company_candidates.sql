WITH answers AS ${response_scan}
SELECT
    product_id, hit.slug, company.doc_id AS company_id, company.doc_url AS company_url,
    CASE
        WHEN coalesce(product_url, '') = '' THEN 'no_url'
        WHEN hit.search_text IS NULL THEN 'no_search'
        WHEN hit.slug IS NULL THEN 'no_hit'
        WHEN named.doc_id IS NULL THEN 'no_slug'
        WHEN company.doc_id IS NULL THEN 'no_company'
        WHEN ${domain_of company.doc_url} IS NULL THEN 'no_domain'
        WHEN ${domain_of company.doc_url} = ${site_of product_url} THEN 'match'
        ELSE 'other_domain'
    END AS outcome
FROM ${products_pending_company}
LEFT JOIN ${first_valid_hit} AS hit ON hit.search_text = nullif(product_url, '')
LEFT JOIN answers AS named ON named.endpoint = 'slug' AND named.request_key = hit.slug
LEFT JOIN answers AS company ON company.endpoint = 'company' AND company.request_key = named.doc_id::VARCHAR
