WITH ledger AS ${notification_high_water},
alerts AS ${replayed_alerts ledger}
SELECT * EXCLUDE (template) FROM ${messages_for alerts}
