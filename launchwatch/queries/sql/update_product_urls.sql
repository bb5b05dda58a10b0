SELECT product_id, product_url, 'updated' AS outcome FROM ${resolve_redirects}
UNION ALL
SELECT product_id, product_url, 'kept' FROM products ANTI JOIN ${resolve_redirects} USING (product_id)
