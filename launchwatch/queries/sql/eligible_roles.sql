WITH current_lists AS (
    SELECT * FROM company_roles
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT company_id, entry.person.user_id AS user_id, entry.role_name AS role_name, min(entry.role_id) AS role_id
FROM (SELECT company_id, unnest(startup_roles) AS entry FROM current_lists)
WHERE entry.role_name IN ('founder', 'past_investor', 'board_member', 'advisor')
    AND entry.role_id <> 0 AND entry.person.user_id <> 0
GROUP BY ALL
