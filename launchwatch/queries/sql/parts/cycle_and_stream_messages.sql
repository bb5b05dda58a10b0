-- The messages of an alert run, as turn 2, and those of the poll stream that continues from its ledger, as turn 3.
WITH of_cycle AS MATERIALIZED ${alert_job},
second_ledger AS MATERIALIZED ${record_notifications}
SELECT *, 2 AS turn FROM of_cycle
UNION ALL BY NAME
SELECT *, 3 AS turn FROM (WITH notifications AS (FROM second_ledger) SELECT * FROM ${stream_outbox})
