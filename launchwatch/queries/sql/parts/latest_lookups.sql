-- The last answer of the link service given to each request.
SELECT request_url, target_url
FROM link_lookups
WHERE service = '$1'
QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY observed_at DESC, seq DESC) = 1
