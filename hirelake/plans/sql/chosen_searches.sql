SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS doc
FROM search_responses
WHERE response_id IN (SELECT response_id FROM screen_responses WHERE kind = 'search' AND chosen)
