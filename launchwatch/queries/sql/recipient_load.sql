WITH alerted AS (
    SELECT DISTINCT product_id, ${tier_of num_votes} AS tier, ${local_day_of created_at} AS alert_day
    FROM notifications JOIN products USING (product_id)
    WHERE tier IS NOT NULL AND created_at IS NOT NULL
),
received AS (
    SELECT *, count(*) OVER (PARTITION BY handle, alert_day) AS that_day
    FROM alerted JOIN ${recipients} USING (product_id)
)
SELECT
    handle,
    count(*) AS alerts,
    count(DISTINCT product_id) AS products,
    first(alert_day ORDER BY that_day DESC, alert_day) AS busiest_day,
    max(that_day) AS busiest_day_alerts
FROM received
GROUP BY handle
