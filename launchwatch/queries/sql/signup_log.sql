SELECT unnest(string_split(email, ';')) AS entry FROM (SELECT DISTINCT * FROM signups)
