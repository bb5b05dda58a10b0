WITH audited (table_name, row_id, product_id, company_id, has_null, turn) AS (
    SELECT 'product_counts', product_id, product_id, NULL::BIGINT, false, 1::BIGINT FROM product_counts
    UNION ALL
    SELECT 'product_links', link_id, product_id, company_id, product_id IS NULL,
        CASE WHEN product_id IS NOT NULL THEN row_number() OVER (PARTITION BY product_id ORDER BY link_id) END
    FROM product_links
    UNION ALL
    SELECT 'stakeholders', stakeholder_id, NULL, company_id, company_id IS NULL OR user_id IS NULL,
        CASE WHEN company_id IS NOT NULL AND user_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY company_id, user_id ORDER BY stakeholder_id) END
    FROM stakeholders
    UNION ALL
    SELECT 'notifications', notification_id, product_id, NULL, product_id IS NULL,
        CASE WHEN product_id IS NOT NULL AND num_votes IS NOT NULL
            THEN row_number() OVER (PARTITION BY product_id, num_votes ORDER BY notification_id) END
    FROM notifications
)
SELECT table_name, row_id, 'null_key' AS violation FROM audited WHERE has_null
UNION ALL
SELECT table_name, row_id, 'repeated_key' FROM audited WHERE turn > 1
UNION ALL
SELECT table_name, row_id, 'unknown_product'
FROM audited ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT table_name, row_id, 'unknown_company'
FROM audited ANTI JOIN companies USING (company_id) WHERE company_id IS NOT NULL
