-- Each document's number of four-word shingles, the smallest id that it reaches by similarities of 0.85 or more,
-- and the number of other documents that it is that similar to.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), elements AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM elements AS one JOIN elements AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT a AS doc_id, count(*) AS n_links FROM links WHERE a != b GROUP BY a) USING (doc_id)
