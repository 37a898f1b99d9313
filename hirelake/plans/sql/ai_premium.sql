SELECT role, if(ai_inflected, 'ai_inflected', 'non_ai') AS "group", count(*) AS n,
    count(monthly_point) AS n_salary_known, median(monthly_point) AS median_monthly_ntd,
    avg(len(skills)) AS mean_skill_count, role_label
FROM refined_postings JOIN reported_roles USING (role)
GROUP BY ALL
