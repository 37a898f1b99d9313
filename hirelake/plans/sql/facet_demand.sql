WITH facets AS (
    SELECT role, facet, count(DISTINCT posting_id) AS n_postings, count(*) AS n_demands
    FROM lake_posting_skills GROUP BY ALL
), leaders AS (
    SELECT role, facet, first(skill_id ORDER BY count DESC, skill_id) AS top_skill_id
    FROM role_skill_demand GROUP BY ALL
)
SELECT role, facet, facet_name, facets.n_postings,
    facets.n_postings / whole.n_postings AS pct_of_role,
    n_demands, n_demands / sum(n_demands) OVER (PARTITION BY role) AS facet_mix, top_skill_id
FROM facets
JOIN leaders USING (role, facet)
JOIN role_ai_penetration whole USING (role)
LEFT JOIN skill_facets USING (facet)
