SELECT
    endpoint, request_key, seq, doc_id,
    parsed ->> 'name' AS doc_name,
    CASE endpoint WHEN 'company' THEN parsed ->> 'company_url' WHEN 'user' THEN parsed ->> 'social_url' END AS doc_url,
    body AS doc
FROM ${usable_responses}
WHERE endpoint IN ('slug', 'company', 'user')
QUALIFY row_number() OVER (PARTITION BY endpoint, request_key ORDER BY observed_at DESC, seq DESC) = 1
