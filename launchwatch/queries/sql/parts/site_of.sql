-- A stored product URL less its web scheme and one leading "www.".
regexp_replace(regexp_replace($1, '^https?://', ''), '^www\.', '')
