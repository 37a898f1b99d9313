WITH members AS (
    SELECT 'records' AS basis, * FROM refined_records
    UNION ALL SELECT 'postings', * FROM refined_postings
    UNION ALL SELECT 'vacancies', * FROM refined_postings
              WHERE posting_id IN (SELECT group_id FROM repost_groups)
)
SELECT basis, role, count(*) AS n, count(*) FILTER (members.ai_inflected) AS ai_inflected,
    avg(members.ai_inflected::INT) AS ai_inflected_share, count(monthly_point) AS n_salary_known,
    median(monthly_point) AS median_monthly_ntd
FROM members GROUP BY ALL
