SELECT product_id, product_url FROM products ANTI JOIN product_links USING (product_id)
