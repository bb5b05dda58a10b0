-- The statement given, over the tables as one more run of the schedule 12:00, 16:00, 20:00 leaves them.
-- It reads and renews finished (runs), arrivals, queued and raised, and takes the deliveries from all_polls.
WITH post_polls AS MATERIALIZED (SELECT * FROM all_polls WHERE run <= (SELECT runs + 1 FROM finished)),
ingested AS MATERIALIZED ${ingest_job},
next_arrivals AS MATERIALIZED (
    FROM arrivals UNION ALL SELECT product_id, runs + 1 FROM ingested, finished WHERE is_new
),
next_finished AS MATERIALIZED (SELECT runs + 1 AS runs FROM finished)
SELECT * FROM (
    WITH products AS (SELECT * EXCLUDE (is_new, votes_count, comments_count) FROM ingested),
    product_counts AS (SELECT product_id, votes_count, comments_count FROM ingested),
    arrivals AS (FROM next_arrivals),
    finished AS (FROM next_finished),
    matched AS MATERIALIZED ${match_job},
    known AS MATERIALIZED (SELECT company_id FROM companies UNION SELECT company_id FROM matched WHERE is_new)
    SELECT * FROM (
        WITH product_links AS (SELECT * EXCLUDE (is_new) FROM matched),
        companies AS (FROM known),
        refreshed AS MATERIALIZED ${stakeholder_job}
        SELECT * FROM (
            WITH stakeholders AS (SELECT * EXCLUDE (outcome) FROM refreshed),
            alerted AS MATERIALIZED (SELECT product_id, votes_count AS num_votes, runs FROM ${alerts_due}, finished),
            next_queued AS MATERIALIZED (FROM queued UNION SELECT product_id, tier, handle FROM ${alert_job}),
            next_raised AS MATERIALIZED (FROM raised UNION ALL FROM alerted),
            ledger AS MATERIALIZED (SELECT product_id, num_votes FROM notifications UNION ALL BY NAME FROM alerted)
            SELECT * FROM (
                WITH queued AS (FROM next_queued), raised AS (FROM next_raised), notifications AS (FROM ledger)
                SELECT * FROM ${$1}
            )
        )
    )
)
