WITH held AS (
    SELECT
        user_id,
        count(DISTINCT company_id) AS companies,
        count(*) FILTER (role_name = 'founder') AS founded,
        count(*) FILTER (role_name = 'past_investor') AS backed
    FROM ${eligible_roles}
    GROUP BY user_id
),
launched AS (
    SELECT DISTINCT user_id, product_id, votes_count
    FROM ${seats}
    JOIN product_links USING (company_id)
    JOIN products USING (product_id)
    LEFT JOIN product_counts USING (product_id)
)
SELECT
    held.*,
    count(product_id) AS launches,
    coalesce(sum(votes_count), 0)::BIGINT AS total_votes,
    first(product_id ORDER BY votes_count DESC NULLS LAST, product_id) AS top_product_id
FROM held LEFT JOIN launched USING (user_id)
GROUP BY ALL
