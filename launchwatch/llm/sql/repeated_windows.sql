-- Each document without the words that a window of 20 covers whose sequence also starts earlier.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, width = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
