SELECT link_id, product_id, CASE WHEN outcome = 'match' THEN company_id END AS company_id
FROM ${assign_serial_ids} JOIN ${company_candidates} USING (product_id)
