-- The panels of a lake that was built from raw_postings and has not changed since.
SELECT 'source_coverage' AS panel, 'all' AS role, source AS item, NULL::INT AS place,
    n_postings AS n, salary_coverage AS value, NULL::VARCHAR AS label
FROM source_coverage
UNION ALL
SELECT 'role_brief', role, role_label, role_order, n_postings, ai_share_pct, salary_text
FROM role_brief
UNION ALL
SELECT 'ai_premium', role, "group", NULL, n_salary_known, median_monthly_ntd, NULL FROM ai_premium
UNION ALL
SELECT 'top_skills', role, skill_id, skill_rank, count, pct, name FROM top_skills
UNION ALL
SELECT 'showcase_postings', role, posting_id, place, NULL, monthly_point, skills_text
FROM showcase_postings JOIN lake_postings USING (posting_id, role)
