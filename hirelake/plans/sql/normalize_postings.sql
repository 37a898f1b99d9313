SELECT posting_id, source, title, company, posted_date, role, in_cluster, skill_ids, skill_count,
    facets_present, ai_inflected, salary_known, salary_period, monthly_point, seniority_years
FROM refined_postings
JOIN extract_skills USING (posting_id, ai_inflected)
JOIN classify_roles USING (posting_id, role)
