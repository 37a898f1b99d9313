SELECT role, skill_id, row_number() OVER (ORDER BY count DESC, name, skill_id)::INT AS skill_rank,
    name, facet, ai_era, count, pct_of_role
FROM role_skill_demand
WHERE role = 'data_engineer'
