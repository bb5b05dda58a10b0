SELECT product_id FROM products WHERE url_attempted UNION SELECT product_id FROM ${resolve_redirects}
