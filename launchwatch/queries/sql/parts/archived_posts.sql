-- Every post of the feed's archive, shaped like a poll.
WITH feed_pages AS (
    SELECT DISTINCT seq, observed_at, request_key, json_extract(${object_of body}, '$.posts[*]') AS posts
    FROM api_responses
    WHERE endpoint = 'posts'
)
SELECT
    seq,
    (position - 1)::INTEGER AS post_index,
    observed_at,
    TRY_CAST(regexp_extract(request_key, '^\d{4}-\d\d-\d\d$') AS DATE) AS feed_day,
    ${integer_of post -> 'id'} AS product_id,
    post ->> 'name' AS product_name,
    post ->> 'tagline' AS tagline,
    TRY_CAST(regexp_extract(post ->> 'created_at', '^.{16,}(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ) AS created_at,
    TRY_CAST(regexp_extract(post ->> 'day', '^\d{4}-\d\d-\d\d$') AS DATE) AS launch_day,
    post ->> 'redirect_url' AS redirect_url,
    nullif((post -> 'user')::VARCHAR, 'null') AS poster,
    ${integer_of post -> '$.user.id'} AS poster_id,
    ${integer_of post -> 'votes_count'} AS votes_count,
    ${integer_of post -> 'comments_count'} AS comments_count
FROM (SELECT *, unnest(posts) AS post, generate_subscripts(posts, 1) AS position FROM feed_pages)
