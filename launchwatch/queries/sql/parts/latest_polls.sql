-- Each product's last poll.
SELECT * FROM ${polls} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, seq DESC) = 1
