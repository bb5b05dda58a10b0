SELECT
    link_id, stakeholder_id, product_id, product_name, company_id, user_id, handle,
    handle IS NOT NULL AND handle <> '' AS reachable
FROM product_links JOIN stakeholders USING (company_id) JOIN products USING (product_id)
