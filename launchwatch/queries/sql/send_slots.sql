SELECT product_id, tier, handle, send_at FROM ${alert_job}
