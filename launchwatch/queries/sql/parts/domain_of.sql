-- The host of the URL given, less one leading "www.".
regexp_replace(${host_of $1}, '^www\.', '')
