WITH documents AS (
    SELECT line_id, appended_at, if(json_valid(line), line, NULL)::JSON AS doc,
        doc -> '$.posting' AS p
    FROM posting_log WHERE regexp_matches(line, '[^\s\pZ]')
), timed AS (
    SELECT *, [
        if(regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           try_cast(t || if(regexp_matches(t, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ), NULL)
        FOR t IN [doc ->> '$.event_time', p ->> '$.fetched_at']
    ] AS times
    FROM documents
), judged AS (
    SELECT *,
        CASE
            WHEN json_type(p) IS DISTINCT FROM 'OBJECT' OR list_bool_or([
                json_type(p, '$.' || field) NOT IN ('VARCHAR', 'NULL')
                FOR field IN ['source', 'source_job_id', 'url', 'title', 'company', 'jd_text',
                              'salary_raw', 'location', 'posted_date', 'seniority_raw',
                              'fetched_at']
            ]) THEN 'corrupt'
            WHEN coalesce(p ->> 'source', '') NOT IN ('104', 'cake', 'other') THEN 'bad_source'
            WHEN (p ->> 'source_job_id') IS NULL THEN 'missing_id'
            WHEN (p ->> 'posted_date')
                IS DISTINCT FROM try_cast(p ->> 'posted_date' AS DATE)::VARCHAR
                THEN 'bad_date'
            WHEN (p ->> 'fetched_at') IS NOT NULL AND times[2] IS NULL THEN 'bad_time'
            ELSE 'valid'
        END AS status
    FROM timed
)
SELECT line_id, status, coalesce(times[1], appended_at) AS event_time,
    (p ->> 'source') || ':' || (p ->> 'source_job_id') AS posting_id, p ->> 'source' AS source,
    coalesce(p ->> 'url', '') AS url, coalesce(p ->> 'title', '') AS title,
    coalesce(p ->> 'company', '') AS company, coalesce(p ->> 'jd_text', '') AS jd_text,
    coalesce(p ->> 'salary_raw', '') AS salary_raw, coalesce(p ->> 'location', '') AS location,
    try_cast(p ->> 'posted_date' AS DATE) AS posted_date,
    coalesce(p ->> 'seniority_raw', '') AS seniority_raw, times[2] AS fetched_at
FROM judged WHERE status = 'valid'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'valid'
