WITH alerts AS (
    SELECT DISTINCT product_id, ${tier_of num_votes} AS tier, true AS is_recorded
    FROM notifications
    WHERE product_id IS NOT NULL AND tier IS NOT NULL
), owed AS (
    SELECT product_id, tier, handle, true AS is_owed FROM alerts JOIN ${recipients} USING (product_id)
), messages AS (
    SELECT product_id, tier, handle, count(*) AS copies, count(sent_at) AS posted, max(send_at) AS last_due
    FROM queued_messages
    WHERE product_id IS NOT NULL AND tier IS NOT NULL AND handle IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id, tier, handle, coalesce(copies, 0) AS queued, coalesce(posted, 0) AS sent,
    CASE
        WHEN is_recorded IS NULL THEN 'unrecorded'
        WHEN is_owed IS NULL THEN 'not_owed'
        WHEN queued = 0 THEN 'never_queued'
        WHEN sent > 1 THEN 'repeated'
        WHEN sent = 1 THEN 'sent'
        WHEN last_due > TIMESTAMPTZ '2024-03-11 20:00:00+00' THEN 'waiting'
        ELSE 'lost'
    END AS outcome
FROM (SELECT * FROM owed FULL JOIN messages USING (product_id, tier, handle))
LEFT JOIN alerts USING (product_id, tier)
