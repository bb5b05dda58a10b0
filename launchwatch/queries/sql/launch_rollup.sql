WITH labelled AS (
    SELECT
        *,
        coalesce(launch_day::VARCHAR, 'unknown') AS by_day,
        coalesce(${tier_of votes_count}::VARCHAR, 'none') AS by_tier,
        product_id IN (SELECT product_id FROM product_links WHERE company_id IS NOT NULL) AS is_matched
    FROM products LEFT JOIN product_counts USING (product_id)
)
SELECT
    coalesce(by_day, 'all') AS day_label,
    coalesce(by_tier, 'all') AS tier_label,
    count(*) AS launches,
    count(*) FILTER (is_matched) AS matched,
    coalesce(sum(votes_count), 0)::BIGINT AS total_votes,
    coalesce(sum(comments_count), 0)::BIGINT AS total_comments,
    median(votes_count)::DOUBLE AS median_votes
FROM labelled
GROUP BY CUBE (by_day, by_tier)
