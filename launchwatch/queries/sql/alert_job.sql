WITH due AS ${alerts_due}
SELECT
    product_id, tier, handle, votes_count, short_url,
    TIMESTAMPTZ '2024-03-11 20:00:00+00'
        + to_seconds(10 * row_number() OVER (ORDER BY product_id, tier, handle)) AS send_at,
    message
FROM ${messages_for due}
