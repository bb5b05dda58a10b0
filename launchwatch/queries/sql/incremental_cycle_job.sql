WITH all_polls AS MATERIALIZED (
    SELECT *, CASE
        WHEN max(observed_at) OVER (ORDER BY seq) > TIMESTAMPTZ '2024-03-11 16:00:00+00' THEN 3
        WHEN max(observed_at) OVER (ORDER BY seq) > TIMESTAMPTZ '2024-03-11 12:00:00+00' THEN 2
        ELSE 1
    END AS run
    FROM post_polls
),
finished AS (SELECT 0 AS runs),
arrivals AS (SELECT product_id, 0 AS inserted_run FROM products),
queued AS (SELECT 0::BIGINT AS product_id, 0::BIGINT AS tier, '' AS handle LIMIT 0),
raised AS (SELECT product_id, num_votes, 0 AS runs FROM notifications LIMIT 0)
SELECT * FROM ${after_delivery after_delivery after_delivery rehearsed_products}
