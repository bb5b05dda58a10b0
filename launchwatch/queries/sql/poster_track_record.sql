WITH posted AS (
    SELECT *, ${integer_of parsed -> 'id'} AS poster_id
    FROM (SELECT *, ${object_of poster} AS parsed FROM products) LEFT JOIN product_counts USING (product_id)
    WHERE poster_id IS NOT NULL
),
anchored AS (
    SELECT *, launch_day - (dense_rank() OVER (PARTITION BY poster_id ORDER BY launch_day))::INTEGER AS anchor
    FROM posted
)
SELECT
    poster_id,
    count(*) AS launches,
    count(*) FILTER (votes_count > 100) AS hits,
    coalesce(sum(votes_count), 0)::BIGINT AS total_votes,
    first(product_id ORDER BY votes_count DESC NULLS LAST, product_id) AS best_product_id,
    max(streak)::INTEGER AS longest_streak
FROM (SELECT *, count(DISTINCT launch_day) OVER (PARTITION BY poster_id, anchor) AS streak FROM anchored)
GROUP BY poster_id
