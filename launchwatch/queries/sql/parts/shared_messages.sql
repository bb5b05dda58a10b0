-- What an alert run, a cycle and the poll stream add to the stored outbox. Which of the later slots each of the
-- stream's messages gets depends on how the polls are cut into batches, so its send_at is left null here.
WITH of_queue AS MATERIALIZED ${alert_job},
first_ledger AS MATERIALIZED ${record_notifications},
of_the_others AS (
    WITH notifications AS (SELECT * EXCLUDE (is_new) FROM first_ledger)
    SELECT * FROM ${after_enrichment cycle_and_stream_messages}
),
added AS (
    SELECT *
    FROM (SELECT *, 1 AS turn FROM of_queue UNION ALL BY NAME FROM of_the_others)
    ANTI JOIN queued_messages USING (product_id, tier, handle)
    QUALIFY turn = min(turn) OVER (PARTITION BY product_id, tier, handle)
)
SELECT
    product_id, tier, handle, ['queue', 'cycle', 'stream'][turn] AS producer, votes_count, short_url, message,
    CASE WHEN turn < 3 THEN
        (SELECT greatest(max(send_at), TIMESTAMPTZ '2024-03-11 20:00:00+00') FROM queued_messages)
            + to_seconds(10 * row_number() OVER (ORDER BY turn, product_id, tier, handle))
    END AS send_at
FROM added
