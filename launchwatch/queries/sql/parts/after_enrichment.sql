-- The statement given, over the tables as ingest, matching and stakeholder refresh leave them.
WITH ingested AS MATERIALIZED ${ingest_job}
SELECT * FROM (
    WITH products AS (SELECT * EXCLUDE (votes_count, comments_count) FROM ingested),
    product_counts AS (SELECT product_id, votes_count, comments_count FROM ingested),
    matched AS MATERIALIZED ${match_job},
    known AS (SELECT company_id FROM companies UNION SELECT company_id FROM matched WHERE is_new)
    SELECT * FROM (
        WITH product_links AS (SELECT * FROM matched),
        companies AS (SELECT * FROM known),
        refreshed AS MATERIALIZED ${stakeholder_job}
        SELECT * FROM (WITH stakeholders AS (SELECT * FROM refreshed) SELECT * FROM ${$1})
    )
)
