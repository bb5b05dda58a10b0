WITH repeated AS (
    SELECT
        product_id,
        ${tier_of num_votes} AS tier,
        count(*) AS alerts,
        min(notification_id) AS first_notification_id,
        arg_min(num_votes, notification_id) AS first_votes
    FROM notifications
    WHERE product_id IS NOT NULL AND tier IS NOT NULL
    GROUP BY product_id, tier
    HAVING alerts >= 2
)
SELECT repeated.*, count(handle) AS recipients, (alerts - 1) * count(handle) AS surplus_messages
FROM repeated LEFT JOIN ${recipients} USING (product_id)
GROUP BY product_id, tier, alerts, first_notification_id, first_votes
