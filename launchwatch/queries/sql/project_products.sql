SELECT
    product_id, product_name, tagline, created_at, launch_day, discussion_url, redirect_url, screenshot_url, viewer,
    maker_inside, poster, NULL::VARCHAR AS product_url
FROM ${earliest_polls}
