WITH RECURSIVE answers AS ${latest_lookups redirect},
walk AS (
    SELECT request_url AS start, request_url AS url, []::VARCHAR[] AS passed FROM answers
    UNION ALL
    SELECT start, target_url, list_append(passed, url)
    FROM walk JOIN answers ON request_url = url
    WHERE target_url <> '' AND NOT list_contains(passed, url)
)
SELECT
    start AS request_url,
    list_contains(passed, url) AS is_loop,
    CASE WHEN NOT is_loop THEN len(passed)::INTEGER END AS hops,
    CASE WHEN NOT is_loop THEN url END AS final_url,
    ${origin_of final_url} AS origin
FROM walk
QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(passed) DESC) = 1
