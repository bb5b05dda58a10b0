WITH RECURSIVE screened AS (
    SELECT *, CASE
        WHEN product_id IS NULL OR tier IS NULL OR send_at IS NULL THEN 'unusable'
        WHEN coalesce(handle, '') = '' OR coalesce(message, '') = '' THEN 'unusable'
        WHEN send_at <= TIMESTAMPTZ '2024-03-11 07:00:00+00' THEN 'expired'
    END AS fault
    FROM queued_messages
    WHERE sent_at IS NULL
),
going AS MATERIALIZED (
    SELECT message_id, send_at, row_number() OVER (ORDER BY send_at, message_id) AS turn
    FROM (
        SELECT *
        FROM screened ANTI JOIN (FROM queued_messages WHERE sent_at IS NOT NULL) USING (product_id, tier, handle)
        WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, tier, handle ORDER BY send_at, message_id) = 1
    )
),
posted AS (
    SELECT NULL::BIGINT AS message_id, 0::BIGINT AS turn, max(sent_at) AS posted_at FROM queued_messages
    UNION ALL
    SELECT
        going.message_id,
        going.turn,
        greatest(TIMESTAMPTZ '2024-03-11 20:00:00+00', send_at, posted_at + INTERVAL 10 SECONDS)
    FROM posted JOIN going ON going.turn = posted.turn + 1
)
SELECT
    message_id, product_id, tier, handle, send_at,
    coalesce(fault, if(turn IS NULL, 'duplicate', 'posted')) AS outcome,
    posted_at AS sent_at
FROM screened LEFT JOIN posted USING (message_id)
