WITH incoming AS (
    SELECT doc_id AS company_id, body
    FROM ${usable_responses}
    WHERE endpoint = 'company'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT
    company_id,
    coalesce(body, doc) AS doc,
    ${object_of coalesce(body, doc)} ->> 'name' AS company_name,
    ${object_of coalesce(body, doc)} ->> 'company_url' AS company_url,
    CASE WHEN companies.company_id IS NULL THEN 'inserted' WHEN body IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM companies FULL JOIN incoming USING (company_id)
