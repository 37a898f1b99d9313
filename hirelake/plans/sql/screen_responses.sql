WITH responses AS (
    SELECT 'search' AS kind, response_id, run_id, [source, keyword_ord::VARCHAR] AS request,
        status, fetched_at, body
    FROM search_responses
    UNION SELECT 'detail', response_id, run_id, [job_id], status, fetched_at, body
    FROM detail_responses
    UNION SELECT 'page', response_id, run_id, [source, url], status, fetched_at, body FROM job_pages
), judged AS (
    SELECT *,
        CASE
            WHEN status < 400 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
                THEN 'usable'
            WHEN status IN (403, 503)
                OR regexp_matches(body[1:2000], '(?i)just a moment|cloudflare|cf-mitigated|cf-chl')
                THEN 'blocked'
            WHEN status IS NULL OR status >= 400 OR coalesce(body, '') = '' THEN 'failed'
            ELSE 'usable'
        END AS verdict
    FROM responses
)
SELECT kind, response_id, run_id, verdict,
    verdict = 'usable' AND row_number() OVER (PARTITION BY kind, run_id, request, verdict
                                              ORDER BY fetched_at DESC, response_id DESC) = 1
                                                  AS chosen
FROM judged
