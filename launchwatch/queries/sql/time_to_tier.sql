WITH checked AS (
    SELECT product_id, observed_at, seq, votes_count, unnest([50, 100, 200])::BIGINT AS tier FROM ${vote_polls}
),
crossings AS (
    SELECT * FROM checked
    WHERE votes_count > tier
    QUALIFY row_number() OVER (PARTITION BY product_id, tier ORDER BY observed_at, seq) = 1
)
SELECT
    product_id, tier, observed_at AS crossed_at, votes_count,
    floor((epoch_us(observed_at) - epoch_us(created_at)) / 1000000)::BIGINT AS seconds_to_cross,
    EXISTS (
        SELECT 1 FROM checked
        WHERE checked.product_id = crossings.product_id AND checked.tier = crossings.tier
            AND (checked.observed_at, checked.seq) > (crossings.observed_at, crossings.seq)
            AND checked.votes_count <= checked.tier
    ) AS fell_back
FROM crossings JOIN (SELECT product_id, created_at FROM ${earliest_polls}) USING (product_id)
