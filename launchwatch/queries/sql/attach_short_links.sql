SELECT product_id, short_url FROM products JOIN ${short_links} USING (redirect_url)
