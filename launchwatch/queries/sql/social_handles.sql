SELECT request_key, doc_id AS user_id, doc_url AS social_url, ${handle_of doc_url} AS handle
FROM ${response_scan}
WHERE endpoint = 'user'
