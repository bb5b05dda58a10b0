SELECT
    lower(trim(piece, ' ' || chr(9) || chr(13) || chr(10))) AS address,
    count(DISTINCT seq) AS submissions,
    min(observed_at) AS first_signup,
    max(observed_at) AS last_signup
FROM (SELECT seq, observed_at, unnest(string_split(email, ';')) AS piece FROM signups)
WHERE regexp_full_match(address, '[^@ \t\r\n]+@[^@ \t\r\n]+')
GROUP BY address
