-- Each product's first poll.
SELECT * FROM ${polls} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at, seq) = 1
