-- The handle in the social URL given. Each replacement removes a first occurrence only.
nullif(
    ($1)
        .regexp_replace('https://', '')
        .regexp_replace('http://', '')
        .regexp_replace('www\.social\.example/', '')
        .regexp_replace('social\.example/', '')
        .regexp_replace('[?!/#]+', ''),
    ''
)
