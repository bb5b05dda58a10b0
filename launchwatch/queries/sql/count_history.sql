WITH marked AS (
    SELECT *, row_number() OVER in_order = 1
        OR votes_count IS DISTINCT FROM lag(votes_count) OVER in_order
        OR comments_count IS DISTINCT FROM lag(comments_count) OVER in_order AS starts
    FROM ${polls}
    WINDOW in_order AS (PARTITION BY product_id ORDER BY observed_at, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY product_id ORDER BY observed_at, seq) AS version_number
    FROM marked
)
SELECT
    product_id, version_number, votes_count, comments_count,
    min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY product_id ORDER BY version_number) AS valid_to,
    count(*) AS polls
FROM numbered
GROUP BY product_id, version_number, votes_count, comments_count
