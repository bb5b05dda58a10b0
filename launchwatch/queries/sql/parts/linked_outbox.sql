-- The outbox with each product's link.
SELECT product_id, tier, handle, company_id, link_id, votes_count, short_url, send_at
FROM ${alert_job} JOIN product_links USING (product_id)
