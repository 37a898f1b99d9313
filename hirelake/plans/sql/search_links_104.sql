WITH urls AS (
    SELECT run_id, keyword_ord, keyword, min(place) AS place,
        split_part(if(link LIKE 'http%', '', 'https://board104.example') || link, '?', 1) AS url
    FROM search_page_links
    WHERE source = '104' AND json_type(doc) IS DISTINCT FROM 'OBJECT' AND link LIKE '%/job/%'
    GROUP BY ALL
)
SELECT run_id, keyword_ord,
    row_number() OVER (PARTITION BY run_id, keyword_ord ORDER BY place)::INT AS list_pos,
    keyword, url, string_split(rtrim(url, '/'), '/')[-1] AS job_id
FROM urls QUALIFY list_pos <= 20
