-- The poster is JSON text whose spacing and key order are free; here it is spelled compactly, keys sorted.
SELECT * REPLACE (
    CASE WHEN json_type(poster) = 'OBJECT' AND poster <> '{}' THEN (
        SELECT '{' || string_agg(to_json(key) || ':' || value, ',' ORDER BY key) || '}' FROM json_each(poster)
    ) ELSE poster END AS poster
)
FROM ${archived_posts}
