-- The scheme and host of the URL given, or null.
lower(split_part($1, ':', 1)) || '://' || ${host_of $1}
