WITH products AS (FROM main.products LIMIT 0),
product_counts AS (FROM main.product_counts LIMIT 0),
companies AS (FROM main.companies LIMIT 0),
product_links AS (FROM main.product_links LIMIT 0),
stakeholders AS (FROM main.stakeholders LIMIT 0),
notifications AS (FROM main.notifications LIMIT 0)
SELECT * FROM ${after_enrichment linked_outbox}
