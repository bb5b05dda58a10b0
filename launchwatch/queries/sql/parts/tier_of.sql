-- The tier of the votes given, or null.
CASE WHEN $1 > 200 THEN 200 WHEN $1 > 100 THEN 100 WHEN $1 > 50 THEN 50 END::BIGINT
