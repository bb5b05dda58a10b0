SELECT *, false AS is_new FROM products
UNION ALL BY NAME
SELECT *, false AS url_attempted, true AS is_new FROM ${project_products} ANTI JOIN products USING (product_id)
