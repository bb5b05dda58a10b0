SELECT
    search_text, position::INTEGER AS hit_rank, hit.link AS link,
    regexp_replace(hit.link, 'https://dir\.example/', '') AS slug
FROM (SELECT search_text, unnest(hits) AS hit, generate_subscripts(hits, 1) AS position FROM ${latest_searches})
