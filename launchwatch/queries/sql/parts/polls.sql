-- Each poll of a product, once.
SELECT DISTINCT * FROM post_polls WHERE product_id IS NOT NULL
