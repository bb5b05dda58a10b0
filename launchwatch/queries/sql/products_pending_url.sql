SELECT product_id, redirect_url FROM products WHERE NOT url_attempted
