SELECT role,
    row_number() OVER (PARTITION BY role ORDER BY count DESC, name, skill_id)::INT AS skill_rank,
    skill_id, name, count, pct_of_role * 100 AS pct,
    if(ai_era, 'AI-era', 'Foundational') AS skill_type
FROM role_skill_demand
WHERE role <> 'other'
QUALIFY skill_rank <= 15
