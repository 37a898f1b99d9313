WITH pairs AS (
    SELECT role, ai.skill_id AS ai_skill_id, base.skill_id AS base_skill_id, count(*) AS n_both
    FROM lake_posting_skills ai JOIN lake_posting_skills base USING (posting_id, role)
    WHERE ai.ai_era AND NOT base.ai_era GROUP BY ALL
)
SELECT pairs.*, ai.count AS n_ai, base.count AS n_base, n_both / n_postings AS support,
    n_both / n_ai AS confidence, n_both * n_postings / (n_ai * n_base) AS lift
FROM pairs
JOIN role_ai_penetration USING (role)
JOIN role_skill_demand ai ON ai.role = pairs.role AND ai.skill_id = ai_skill_id
JOIN role_skill_demand base ON base.role = pairs.role AND base.skill_id = base_skill_id
