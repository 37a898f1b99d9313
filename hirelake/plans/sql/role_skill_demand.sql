SELECT role, skill_id, name, facet, ai_era, count(*) AS count,
    count(*) / any_value(n_postings) AS pct_of_role, role_label
FROM lake_posting_skills JOIN role_ai_penetration USING (role)
GROUP BY ALL
