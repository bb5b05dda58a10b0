SELECT * FROM ${alert_job}
