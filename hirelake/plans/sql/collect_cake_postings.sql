SELECT run_id, keyword_ord, list_pos, source, job_id AS source_job_id, url, title, company,
    text AS jd_text, salary_raw, location, '' AS seniority_raw, fetched_at
FROM search_links_cake
JOIN page_fields_cake USING (run_id, url)
JOIN page_parts USING (response_id, run_id, url)
WHERE first_in_run
