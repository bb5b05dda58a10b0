WITH runs (run_number, horizon) AS (VALUES (1, TIMESTAMPTZ '2024-03-05 00:00:00+00'), (2, 'infinity'::TIMESTAMPTZ)),
worked AS (
    SELECT company_id, run_number, startup_roles
    FROM company_roles JOIN runs ON observed_at < horizon
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY run_number, observed_at DESC, seq DESC) = 1
),
people AS (
    SELECT DISTINCT company_id, entry.person.user_id::VARCHAR AS request_key
    FROM (SELECT company_id, unnest(startup_roles) AS entry FROM worked)
    WHERE entry.role_name IN ('founder', 'past_investor', 'board_member', 'advisor')
        AND entry.role_id <> 0 AND entry.person.user_id <> 0
),
profiles AS (
    SELECT run_number, request_key, body, ${handle_of parsed ->> 'social_url'} AS handle
    FROM ${usable_responses} JOIN runs ON observed_at < horizon
    WHERE endpoint = 'user'
    QUALIFY row_number() OVER (PARTITION BY run_number, request_key ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT company_id, run_number, count(request_key) AS eligible, count(body) AS saved, count(handle) AS with_handle
FROM companies
LEFT JOIN worked USING (company_id)
LEFT JOIN people USING (company_id)
LEFT JOIN profiles USING (run_number, request_key)
GROUP BY company_id, run_number
