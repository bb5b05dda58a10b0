-- Each product after the runs of after_delivery, with what they did to it.
SELECT
    product_id, product_name, product_url, votes_count, company_id, coalesce(messages, 0) AS messages,
    inserted_run, coalesce(counts_run, 0) AS counts_run, coalesce(alert_votes, []) AS alert_votes
FROM products
JOIN arrivals USING (product_id)
LEFT JOIN product_counts USING (product_id)
LEFT JOIN (SELECT product_id, min(company_id) AS company_id FROM product_links GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS messages FROM queued GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, run AS counts_run FROM ${latest_polls}) USING (product_id)
LEFT JOIN (SELECT product_id, list(num_votes ORDER BY runs) AS alert_votes FROM raised GROUP BY ALL) USING (product_id)
