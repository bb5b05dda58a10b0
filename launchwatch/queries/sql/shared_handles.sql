SELECT
    lower(regexp_replace(handle, '^@', '')) AS account,
    count(DISTINCT user_id) AS people,
    count(DISTINCT company_id) AS companies,
    list_sort(list(DISTINCT handle)) AS spellings
FROM stakeholders
WHERE account <> ''
GROUP BY account
HAVING people >= 2 OR count(DISTINCT handle) >= 2
