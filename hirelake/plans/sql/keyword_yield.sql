WITH hits AS (
    SELECT '104' AS source, keyword, job_id FROM search_list_rows
    UNION ALL SELECT '104', keyword, job_id FROM search_links_104
    UNION ALL SELECT 'cake', keyword, job_id FROM search_links_cake
), found AS (
    SELECT source, keyword, count(*) AS n_hits, count(DISTINCT job_id) AS n_jobs,
        count(DISTINCT job_id) FILTER (n_keywords = 1) AS n_exclusive
    FROM (SELECT *, count(DISTINCT keyword) OVER (PARTITION BY source, job_id) AS n_keywords
          FROM hits WHERE job_id <> '')
    GROUP BY ALL
), asked AS (
    SELECT source, keyword, count(*) AS n_responses,
        count(*) FILTER (verdict = 'blocked') AS n_blocked,
        count(*) FILTER (chosen) AS n_chosen
    FROM (SELECT DISTINCT response_id, source, keyword FROM search_responses)
    JOIN screen_responses USING (response_id)
    WHERE kind = 'search' AND source IN ('104', 'cake') GROUP BY ALL
)
SELECT source, keyword,
    format(if(source = 'cake', 'https://cake.example/jobs?q={}',
              'https://board104.example/jobs/search/?keyword={}&jobsource=joblist_search'),
           replace(url_encode(keyword), '%20', '+')) AS search_url,
    n_responses, n_blocked, n_chosen, coalesce(n_hits, 0) AS n_hits, coalesce(n_jobs, 0) AS n_jobs,
    coalesce(n_exclusive, 0) AS n_exclusive
FROM asked LEFT JOIN found USING (source, keyword)
