SELECT product_id, tier, handle, message FROM ${alert_job}
