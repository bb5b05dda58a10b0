-- The messages for the relation of alerts given.
SELECT
    product_id,
    tier,
    handle,
    votes_count,
    short_url,
    template,
    format(
        template.replace('{handle}', '{0}').replace('{product}', '{1}')
            .replace('{link}', '{2}').replace('{tier}', '{3}'),
        handle, coalesce(product_name, ''), short_url, tier
    ) AS message
FROM (SELECT product_id, tier, votes_count FROM $1)
JOIN (SELECT product_id, product_name, redirect_url FROM products) USING (product_id)
JOIN ${short_links} USING (redirect_url)
JOIN ${recipients} USING (product_id)
JOIN ${templates} USING (tier)
WHERE choice = ('0x' || md5(concat_ws('|', product_id, tier, handle))[:8])::BIGINT % 4
