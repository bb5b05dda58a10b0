SELECT search_text, arg_min(slug, hit_rank) AS slug, min(hit_rank) AS hit_rank, count(slug)::INTEGER AS valid_hits
FROM ${latest_searches} LEFT JOIN ${top_level_hits} USING (search_text)
GROUP BY search_text
