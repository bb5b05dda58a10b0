-- The text given as JSON if it is a complete object, else null.
CASE WHEN json_type(TRY_CAST($1 AS JSON)) = 'OBJECT' THEN TRY_CAST($1 AS JSON) END
