WITH links AS (
    SELECT run_id, keyword_ord, keyword,
        row_number() OVER (PARTITION BY run_id, keyword_ord ORDER BY min(place))::INT AS list_pos,
        split_part(regexp_replace(link, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '?', 1) AS bare
    FROM search_page_links
    WHERE source = 'cake' AND link LIKE '%/companies/%' AND link LIKE '%/jobs/%'
    GROUP BY run_id, keyword_ord, keyword, link
    QUALIFY list_pos <= 20
), urls AS (
    SELECT *,
        CASE WHEN bare LIKE 'http%' THEN '' WHEN bare LIKE '//%' THEN 'https:'
             WHEN bare LIKE '/%' THEN 'https://cake.example' ELSE 'https://cake.example/' END
        || bare AS url,
        regexp_extract_all(regexp_extract(url, '(?s)cake\.example(.*)', 1), '[^/]+') AS steps
    FROM links
)
SELECT run_id, keyword_ord, list_pos, keyword, url,
    coalesce(if(steps[1] = 'companies' AND steps[3] = 'jobs', steps[2] || '/' || steps[4], NULL),
             steps[-1], url) AS job_id,
    row_number() OVER (PARTITION BY run_id, url ORDER BY keyword_ord, list_pos) = 1 AS first_in_run
FROM urls
