SELECT syllabus_id, skill_id, coalesce(provider, 'Unknown provider') AS provider,
    coalesce(program, 'Unknown program') AS program, role AS target_role, name, ai_era, count, pct,
    plot_order, coalesce(list_contains(syllabi.taught, skill_id), false) AS taught
FROM syllabi JOIN top_skills_mixed ON role = coalesce(syllabi.target_role, 'data_engineer')
