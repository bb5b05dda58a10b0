SELECT
    product_id, created_at, ${local_day_of created_at} AS local_day,
    ${start_of local_day} AS day_start, ${start_of local_day - 1} AS previous_day_start
FROM products
