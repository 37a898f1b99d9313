SELECT run_id, seq, route, source || ':' || source_job_id AS posting_id, url, title, company,
    salary_raw, length(jd_text)::INT AS jd_chars, fetched_at
FROM collected_postings
