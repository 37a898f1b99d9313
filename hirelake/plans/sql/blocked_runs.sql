SELECT DISTINCT run_id FROM search_responses JOIN screen_responses USING (response_id, run_id)
WHERE kind = 'search' AND source = '104' AND verdict = 'blocked'
