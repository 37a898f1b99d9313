SELECT role, skill_id, name, facet, ai_era,
    count(*) FILTER (list_contains(skill_list, skill_id)) AS count,
    avg(list_contains(skill_list, skill_id)::INT) AS pct_of_role
FROM current_events CROSS JOIN resolved_skills
GROUP BY ALL HAVING pct_of_role > 0
