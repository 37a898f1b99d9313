WITH routed AS (
    SELECT 'api' AS route, * FROM collect_api_postings ANTI JOIN url_lists USING (run_id)
    UNION ALL BY NAME
    SELECT 'browser' AS route, * FROM collect_browser_postings ANTI JOIN url_lists USING (run_id)
    UNION ALL BY NAME SELECT 'url_list' AS route, * FROM collect_url_list_postings
    UNION ALL BY NAME SELECT 'cake' AS route, * FROM collect_cake_postings
)
SELECT *,
    row_number() OVER (PARTITION BY run_id ORDER BY source, keyword_ord, list_pos, line_id)::INT
        AS seq
FROM routed
