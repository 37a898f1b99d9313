SELECT posting_id, record_id, source, coalesce(url, '') AS url, coalesce(title, '') AS title,
    coalesce(company, '') AS company, coalesce(jd_text, '') AS jd_text,
    coalesce(salary_raw, '') AS salary_raw, coalesce(location, '') AS location,
    checked.posted_date, coalesce(seniority_raw, '') AS seniority_raw, fetched_at
FROM validate_postings checked JOIN raw_postings USING (record_id)
WHERE status = 'valid'
