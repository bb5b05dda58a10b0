WITH due AS ${alerts_due}
SELECT product_id, tier, handle, template FROM ${messages_for due}
