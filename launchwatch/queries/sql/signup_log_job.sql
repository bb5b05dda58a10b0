SELECT entry, count(*) AS occurrences FROM ${signup_log} GROUP BY entry
