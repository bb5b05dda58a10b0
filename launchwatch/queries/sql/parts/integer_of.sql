-- The JSON value given if it is an integer, else null.
CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST($1 AS BIGINT) END
