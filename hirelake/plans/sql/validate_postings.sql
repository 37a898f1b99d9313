WITH judged AS (
    SELECT *,
        CASE
            WHEN source IS NULL OR source NOT IN ('104', 'cake', 'other') THEN 'bad_source'
            WHEN source_job_id IS NULL THEN 'missing_id'
            WHEN posted_date IS DISTINCT FROM try_cast(posted_date AS DATE)::VARCHAR THEN 'bad_date'
            ELSE 'valid'
        END AS status
    FROM raw_postings
)
SELECT record_id, status,
    if(status = 'valid', source || ':' || source_job_id, NULL) AS posting_id,
    if(status = 'valid', try_cast(posted_date AS DATE), NULL) AS posted_date,
    if(status = 'valid',
       7 - list_count([url, title, company, jd_text, salary_raw, location, seniority_raw]),
       NULL)::INT AS n_defaulted
FROM judged
