SELECT message_id, product_id, tier, handle, votes_count, short_url, message, send_at, sent_at, false AS is_new
FROM queued_messages
UNION ALL
SELECT
    (SELECT coalesce(max(message_id), 0) FROM queued_messages) + slot,
    product_id, tier, handle, votes_count, short_url, message,
    (SELECT greatest(max(send_at), TIMESTAMPTZ '2024-03-11 20:00:00+00') FROM queued_messages) + to_seconds(10 * slot),
    NULL, true
FROM (
    SELECT *, row_number() OVER (ORDER BY product_id, tier, handle) AS slot
    FROM ${alert_job} ANTI JOIN queued_messages USING (product_id, tier, handle)
)
