WITH lists AS (
    SELECT DISTINCT seq, company_id, observed_at, startup_roles,
        dense_rank() OVER (PARTITION BY company_id ORDER BY observed_at, seq) AS turn
    FROM company_roles
    WHERE len(startup_roles) > 0
),
members AS (
    SELECT company_id, turn, entry.person.user_id AS user_id, entry.role_name AS role_name
    FROM (SELECT company_id, turn, unnest(startup_roles) AS entry FROM lists)
    WHERE entry.role_name IN ('founder', 'past_investor', 'board_member', 'advisor')
        AND entry.role_id <> 0 AND entry.person.user_id <> 0
),
members_before AS (SELECT * REPLACE (turn + 1 AS turn) FROM members),
changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM members EXCEPT FROM members_before)
    UNION ALL
    SELECT *, 'removed' FROM (FROM members_before EXCEPT FROM members)
)
SELECT seq, user_id, role_name, company_id, observed_at, change_kind
FROM changes JOIN lists USING (company_id, turn)
WHERE turn > 1
