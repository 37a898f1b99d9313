SELECT run_id, keyword_ord, list_pos, source, job_id AS source_job_id, url, title, company,
    coalesce(nullif(detail.jd_text, ''), description) AS jd_text,
    coalesce(nullif(listed.salary_raw, ''), detail.salary_raw, '') AS salary_raw,
    coalesce(nullif(listed.location, ''), detail.location, '') AS location,
    coalesce(nullif(listed.seniority_raw, ''), detail.seniority_raw, '') AS seniority_raw,
    coalesce(detail.fetched_at, search.fetched_at) AS fetched_at
FROM search_list_rows listed
JOIN chosen_searches search USING (run_id, keyword_ord)
LEFT JOIN (SELECT * FROM detail_payloads JOIN parsed_details USING (run_id, job_id, parsed)
           WHERE job_id <> '') detail USING (run_id, job_id)
WHERE source = '104' AND run_id NOT IN (SELECT run_id FROM blocked_runs)
