WITH profiles AS (
    SELECT doc_id AS user_id, body, parsed, observed_at
    FROM ${usable_responses}
    WHERE endpoint = 'user'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT
    stakeholder_id, company_id, user_id,
    coalesce(body, doc) AS doc,
    if(body IS NULL, handle, ${handle_of parsed ->> 'social_url'}) AS handle,
    observed_at AS refreshed_at
FROM stakeholders LEFT JOIN profiles USING (user_id)
