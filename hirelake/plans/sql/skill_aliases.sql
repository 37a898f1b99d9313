SELECT skill_id, unnest(aliases) AS alias FROM resolved_skills
