-- The lower-cased host of the URL given, or null.
CASE WHEN regexp_matches($1, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN
    nullif(lower(split_part(string_split(regexp_extract($1, '://([^/?#]*)', 1), '@')[-1], ':', 1)), '')
END
