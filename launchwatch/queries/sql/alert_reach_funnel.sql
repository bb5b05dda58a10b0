WITH popular AS (
    SELECT product_id, redirect_url, ${local_day_of created_at} AS local_day, ${tier_of votes_count} AS tier
    FROM products JOIN product_counts USING (product_id)
    WHERE local_day IS NOT NULL AND tier IS NOT NULL
)
SELECT
    local_day,
    tier,
    count(DISTINCT product_id) AS products,
    count(DISTINCT product_id) FILTER (link_id IS NOT NULL) AS examined,
    count(DISTINCT product_id) FILTER (company_id IS NOT NULL) AS linked,
    count(DISTINCT product_id) FILTER (stakeholder_id IS NOT NULL) AS staffed,
    count(DISTINCT product_id) FILTER (handle <> '') AS reachable,
    count(DISTINCT product_id) FILTER (handle <> '' AND short_url IS NOT NULL) AS deliverable,
    count(DISTINCT (product_id, handle)) FILTER (handle <> '' AND short_url IS NOT NULL) AS messages
FROM popular
LEFT JOIN product_links USING (product_id)
LEFT JOIN stakeholders USING (company_id)
LEFT JOIN ${short_links} USING (redirect_url)
GROUP BY local_day, tier
