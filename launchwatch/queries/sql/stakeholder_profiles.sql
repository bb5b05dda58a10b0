SELECT company_id, user_id, doc, ${handle_of doc_url} AS handle
FROM ${seats}
JOIN ${companies_pending_stakeholders} USING (company_id)
JOIN ${response_scan} ON endpoint = 'user' AND request_key = user_id::VARCHAR
