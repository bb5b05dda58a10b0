-- Where each product stands once the due alerts are raised.
SELECT
    product_id, product_url, votes_count, company_id, coalesce(people, 0) AS people, alert_tier,
    coalesce(messages, 0) AS messages
FROM products
LEFT JOIN product_counts USING (product_id)
LEFT JOIN (
    SELECT product_id, min(company_id) AS company_id, count(DISTINCT user_id) AS people
    FROM product_links LEFT JOIN stakeholders USING (company_id)
    GROUP BY product_id
) USING (product_id)
LEFT JOIN (SELECT product_id, tier AS alert_tier FROM ${alerts_due}) USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS messages FROM ${alert_job} GROUP BY product_id) USING (product_id)
