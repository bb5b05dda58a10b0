-- Rows, nulls and distinct values of each column of the relation given.
SELECT column_name, figures[1] AS row_count, figures[1] - figures[2] AS null_count, figures[3] AS distinct_count
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS('.*')), count(DISTINCT COLUMNS('.*'))] AS "\0" FROM $1)
    ON COLUMNS(*) INTO NAME column_name VALUE figures
)
