WITH backing AS (
    SELECT company_id, user_id, count(*) OVER (PARTITION BY user_id) AS backed
    FROM ${eligible_roles}
    WHERE role_name = 'past_investor'
)
SELECT
    a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_companies,
    count(*) / (a.backed + b.backed - count(*)) AS overlap
FROM backing AS a JOIN backing AS b ON a.company_id = b.company_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.backed, b.backed
HAVING count(*) >= 2
