WITH named AS (
    SELECT 'product' AS side, product_id AS id, product_name AS name
    FROM products ANTI JOIN (SELECT * FROM product_links WHERE company_id IS NOT NULL) USING (product_id)
    UNION ALL
    SELECT 'company', company_id, company_name FROM ${upsert_companies}
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY side, id) AS size
    FROM (
        SELECT DISTINCT side, id, substr(text, unnest(range(1, length(text) - 1)), 3) AS gram
        FROM (SELECT side, id, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS text FROM named)
    )
)
SELECT
    product.id AS product_id, company.id AS company_id,
    count(*) / (product.size + company.size - count(*)) AS similarity
FROM grams AS product JOIN grams AS company USING (gram)
WHERE product.side = 'product' AND company.side = 'company'
GROUP BY product.id, company.id, product.size, company.size
HAVING similarity >= 0.6
