SELECT line_id, run_id, source, job_id AS source_job_id, url, title, company, text AS jd_text,
    coalesce(nullif(salary_label, ''), salary_hint) AS salary_raw,
    coalesce(nullif(location_label, ''), location_hint) AS location,
    seniority_label AS seniority_raw, fetched_at
FROM url_list_entries
JOIN page_fields_104 USING (run_id, url)
JOIN page_parts USING (response_id, run_id, url)
