WITH classified AS (
    SELECT *, CASE
        WHEN body IS NULL OR body = '' THEN 'empty'
        WHEN parsed IS NULL THEN 'malformed'
        WHEN endpoint = 'posts' AND json_array_length(parsed, '$.posts') > 0 THEN 'usable'
        WHEN endpoint <> 'posts' AND ${integer_of parsed -> 'id'} <> 0 THEN 'usable'
        ELSE 'no content'
    END AS verdict
    FROM (SELECT DISTINCT *, ${object_of body} AS parsed FROM api_responses)
)
SELECT
    endpoint,
    timezone('UTC', observed_at)::DATE AS observed_day,
    count(*) AS responses,
    count(DISTINCT request_key) AS requests,
    count(*) FILTER (verdict = 'empty') AS empty_bodies,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'no content') AS no_content,
    count(*) FILTER (verdict = 'usable') AS usable
FROM classified
GROUP BY endpoint, observed_day
