SELECT product_id, product_name, created_at FROM products WHERE created_at > TIMESTAMPTZ '2024-03-11 07:00:00+00'
