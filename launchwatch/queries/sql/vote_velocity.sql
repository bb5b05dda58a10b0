WITH closing AS (
    SELECT *, ${hour_of observed_at} AS hour_start, count(*) OVER (PARTITION BY product_id, hour_start) AS polls
    FROM ${vote_polls}
    QUALIFY row_number() OVER (PARTITION BY product_id, hour_start ORDER BY observed_at DESC, seq DESC) = 1
)
SELECT
    product_id, hour_start, polls, votes_count,
    votes_count - lag(votes_count) OVER in_order AS gain,
    gain / ((epoch_us(observed_at) - epoch_us(lag(observed_at) OVER in_order)) / 3600000000) AS votes_per_hour
FROM closing
WINDOW in_order AS (PARTITION BY product_id ORDER BY hour_start)
