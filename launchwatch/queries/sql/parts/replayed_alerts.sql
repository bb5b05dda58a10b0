-- The alerts from checking poll after poll, starting at each product's votes in the relation given.
WITH RECURSIVE counting AS (
    SELECT product_id, ${tier_of votes_count} AS tier, votes_count, observed_at, seq
    FROM ${vote_polls}
    WHERE created_at > ${midnight_before observed_at}
),
raised AS (
    SELECT DISTINCT
        product_id,
        NULL::BIGINT AS tier,
        coalesce(notified_votes, 0)::BIGINT AS votes_count,
        '-infinity'::TIMESTAMPTZ AS observed_at,
        0::BIGINT AS seq
    FROM counting LEFT JOIN $1 USING (product_id)
    UNION ALL
    SELECT counting.*
    FROM raised JOIN counting ON counting.product_id = raised.product_id
    WHERE (counting.observed_at, counting.seq) > (raised.observed_at, raised.seq) AND counting.tier > raised.votes_count
    QUALIFY row_number() OVER (PARTITION BY counting.product_id ORDER BY counting.observed_at, counting.seq) = 1
)
SELECT * FROM raised WHERE tier IS NOT NULL
