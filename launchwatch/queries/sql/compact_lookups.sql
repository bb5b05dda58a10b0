WITH answers AS (
    SELECT service AS lookup_kind, request_url AS request_key, seq, observed_at
    FROM link_lookups WHERE service IN ('redirect', 'shorten')
    UNION SELECT 'search', search_text, seq, observed_at FROM searches
    UNION SELECT 'roles', company_id::VARCHAR, seq, observed_at FROM company_roles
)
SELECT *, count(*) OVER (PARTITION BY lookup_kind, request_key) - 1 AS superseded
FROM answers
QUALIFY row_number() OVER (PARTITION BY lookup_kind, request_key ORDER BY observed_at DESC, seq DESC) = 1
