-- The first batch resolves every stored product that has an answer, so a later one marks only what it inserts.
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY seq DESC) <= 10 AS is_last FROM ${polls}),
newest AS (SELECT product_id FROM ranked WHERE NOT is_last GROUP BY product_id ORDER BY min(seq) DESC LIMIT 10),
polled AS (
    SELECT
        CASE WHEN is_last THEN 3 WHEN product_id IN (FROM newest) THEN 2 ELSE 1 END AS batch_number,
        product_id,
        first(redirect_url ORDER BY observed_at, seq) AS polled_url,
        max({'observed_at': observed_at, 'seq': seq, 'votes': votes_count}) AS last_poll
    FROM ranked
    GROUP BY 1, 2
),
history AS (
    SELECT
        *,
        first_value(polled_url) OVER (PARTITION BY product_id ORDER BY batch_number) AS first_url,
        max(last_poll) OVER (
            PARTITION BY product_id ORDER BY batch_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM polled
)
SELECT
    batch_number,
    product_id,
    earlier IS NULL AND url_attempted IS NULL AS inserted,
    (batch_number = 1 OR inserted) AND request_url IS NOT NULL AS url_marked,
    earlier IS NULL OR (last_poll.observed_at, last_poll.seq) > (earlier.observed_at, earlier.seq) AS counts_written,
    if(earlier IS NULL, stored_votes, earlier.votes) AS previous_votes,
    if(counts_written, last_poll.votes, earlier.votes) AS votes_count,
    if(request_url IS NULL, product_url, origin) AS product_url
FROM history
LEFT JOIN products USING (product_id)
LEFT JOIN (SELECT product_id, votes_count AS stored_votes FROM product_counts) USING (product_id)
LEFT JOIN ${url_origins}
    ON request_url = CASE WHEN url_attempted IS NULL THEN first_url WHEN NOT url_attempted THEN redirect_url END
