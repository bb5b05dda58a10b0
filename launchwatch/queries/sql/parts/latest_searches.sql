-- The last answer to each search.
SELECT * FROM searches QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY observed_at DESC, seq DESC) = 1
