-- Each handle that can be messaged about each product, once.
SELECT DISTINCT product_id, handle FROM product_links JOIN stakeholders USING (company_id) WHERE handle <> ''
