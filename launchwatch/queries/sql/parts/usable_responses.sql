-- Each response that is a JSON object with an integer id other than 0, once.
SELECT *, ${integer_of parsed -> 'id'} AS doc_id
FROM (SELECT DISTINCT *, ${object_of body} AS parsed FROM api_responses)
WHERE doc_id <> 0
