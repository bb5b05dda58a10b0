SELECT
    product_id,
    product_url AS previous_url,
    if(request_url IS NULL, product_url, origin) AS product_url,
    request_url IS NOT NULL AS url_attempted
FROM products LEFT JOIN ${url_origins} ON request_url = redirect_url
WHERE NOT products.url_attempted
