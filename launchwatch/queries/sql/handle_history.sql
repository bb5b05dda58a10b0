WITH seen AS (
    SELECT doc_id AS user_id, observed_at, seq, ${handle_of parsed ->> 'social_url'} AS handle
    FROM ${usable_responses}
    WHERE endpoint = 'user'
),
starts AS (
    SELECT * FROM seen
    WINDOW in_order AS (PARTITION BY user_id ORDER BY observed_at, seq)
    QUALIFY row_number() OVER in_order = 1 OR handle IS DISTINCT FROM lag(handle) OVER in_order
)
SELECT
    user_id, row_number() OVER in_order AS version_number, handle,
    observed_at AS valid_from, lead(observed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY user_id ORDER BY observed_at, seq)
