-- Every run is spelled out here, whether or not it sees a new poll.
WITH RECURSIVE runs AS (
    SELECT unnest(generate_series(
        ${hour_of min(observed_at)}, ${hour_of max(observed_at)} + INTERVAL 1 HOUR, INTERVAL 1 HOUR
    )) AS run_at
    FROM post_polls
),
considered AS (
    SELECT product_id, run_at
    FROM ${earliest_polls} JOIN (SELECT run_at, ${midnight_before run_at} AS cutoff FROM runs)
        ON observed_at <= run_at AND created_at > cutoff
),
instants AS (
    SELECT product_id, observed_at AS run_at, votes_count FROM ${polls}
    QUALIFY row_number() OVER (PARTITION BY product_id, observed_at ORDER BY seq DESC) = 1
),
seen AS (
    SELECT product_id, ${tier_of votes_count} AS tier, considered.run_at, votes_count
    FROM considered ASOF JOIN instants USING (product_id, run_at)
),
raised AS (
    (SELECT * FROM seen WHERE tier > 0 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_at) = 1)
    UNION ALL
    SELECT seen.*
    FROM raised JOIN seen ON seen.product_id = raised.product_id
    WHERE seen.run_at > raised.run_at AND seen.tier > raised.votes_count
    QUALIFY row_number() OVER (PARTITION BY seen.product_id ORDER BY seen.run_at) = 1
)
SELECT * FROM raised
