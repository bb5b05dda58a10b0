SELECT * FROM (
    SELECT
        product_id,
        unnest([
            'product_name', 'tagline', 'discussion_url', 'redirect_url', 'screenshot_url', 'maker_inside', 'poster'
        ]) AS field_name,
        unnest([
            s.product_name, s.tagline, s.discussion_url, s.redirect_url, s.screenshot_url, s.maker_inside, s.poster
        ]) AS stored_value,
        unnest([
            p.product_name, p.tagline, p.discussion_url, p.redirect_url, p.screenshot_url, p.maker_inside, p.poster
        ]) AS polled_value,
        observed_at
    FROM products AS s JOIN ${latest_polls} AS p USING (product_id)
)
WHERE stored_value IS DISTINCT FROM polled_value
