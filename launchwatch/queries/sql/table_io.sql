WITH listings AS (SELECT * EXCLUDE (url_attempted) FROM products),
url_attempts AS (SELECT product_id FROM products WHERE url_attempted)
SELECT 'products' AS table_name, * FROM ${profile_of listings}
UNION ALL SELECT 'url_attempts', * FROM ${profile_of url_attempts}
UNION ALL SELECT 'product_counts', * FROM ${profile_of product_counts}
UNION ALL SELECT 'companies', * FROM ${profile_of companies}
UNION ALL SELECT 'product_links', * FROM ${profile_of product_links}
UNION ALL SELECT 'stakeholders', * FROM ${profile_of stakeholders}
UNION ALL SELECT 'notifications', * FROM ${profile_of notifications}
UNION ALL SELECT 'stakeholder_attempts', 'company_id', 0, 0, 0
