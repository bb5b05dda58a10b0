SELECT product_id, redirect_url, origin AS product_url
FROM ${products_pending_url} JOIN ${url_origins} ON request_url = redirect_url
