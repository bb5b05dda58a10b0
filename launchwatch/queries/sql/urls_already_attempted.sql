SELECT product_id FROM products SEMI JOIN post_polls USING (product_id) WHERE url_attempted
