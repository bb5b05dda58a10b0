WITH gains AS (
    SELECT
        ${hour_of observed_at} - to_hours(back) AS window_start,
        product_id,
        last(votes_count ORDER BY observed_at, seq) - first(votes_count ORDER BY observed_at, seq) AS gain,
        last(votes_count ORDER BY observed_at, seq) AS votes_count
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ${vote_polls})
    GROUP BY window_start, product_id
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, product_id)::INTEGER AS place,
    product_id, gain, votes_count
FROM gains
WHERE gain > 0
QUALIFY place <= 10
