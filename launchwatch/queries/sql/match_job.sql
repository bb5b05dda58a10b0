SELECT link_id, product_id, company_id, false AS is_new FROM product_links
UNION ALL
SELECT link_id, product_id, company_id, true FROM ${append_links}
