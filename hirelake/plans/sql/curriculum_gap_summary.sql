SELECT syllabus_id, coalesce(syllabi.provider, '') AS provider,
    coalesce(syllabi.program, '') AS program, gap.target_role,
    coalesce(list_unique(syllabi.taught), 0)::INT AS n_taught_total,
    count(*) FILTER (NOT ai_era AND gap.taught)::INT AS foundational_taught,
    count(*) FILTER (NOT ai_era)::INT AS foundational_total,
    count(*) FILTER (ai_era AND gap.taught)::INT AS ai_era_taught,
    count(*) FILTER (ai_era)::INT AS ai_era_total,
    coalesce(first(format('{} ({}%)', name, round_even(pct, 0)::INT) ORDER BY count DESC, name,
        skill_id)
             FILTER (ai_era AND NOT gap.taught), '—') AS biggest_uncovered_ai
FROM curriculum_gap gap JOIN syllabi USING (syllabus_id)
GROUP BY ALL
