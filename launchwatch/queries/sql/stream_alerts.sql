WITH empty_ledger AS (SELECT 0 AS product_id, 0 AS notified_votes LIMIT 0)
SELECT * FROM ${replayed_alerts empty_ledger}
