WITH compared AS (
    SELECT role, skill_id, ai_era,
        count(*) FILTER (list_contains(skill_list, skill_id)) AS n_with,
        count(*) FILTER (NOT list_contains(skill_list, skill_id)) AS n_without,
        median(monthly_point) FILTER (list_contains(skill_list, skill_id)) AS median_with,
        median(monthly_point) FILTER (NOT list_contains(skill_list, skill_id)) AS median_without
    FROM refined_postings CROSS JOIN resolved_skills
    WHERE role <> 'other' AND salary_known GROUP BY ALL
)
SELECT *, (median_with - median_without) / nullif(median_without, 0) * 100 AS premium_pct,
    n_with >= 8 AND n_without >= 8 AS interpretable
FROM compared WHERE n_with > 0
