WITH sightings AS (
    SELECT product_id, redirect_url, min(observed_at) AS first_polled
    FROM ${polls} ANTI JOIN (SELECT product_id FROM products WHERE url_attempted) USING (product_id)
    WHERE redirect_url IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id, redirect_url, first_polled,
    min(observed_at) AS answered_at,
    (epoch_us(min(observed_at)) - epoch_us(first_polled)) // 1000000 AS wait_seconds
FROM sightings
LEFT JOIN link_lookups ON service = 'redirect' AND request_url = redirect_url
    AND observed_at BETWEEN first_polled AND first_polled + INTERVAL 1 HOUR
GROUP BY product_id, redirect_url, first_polled
