-- Each poll of a product that shows its votes, once.
SELECT * FROM ${polls} WHERE votes_count IS NOT NULL
