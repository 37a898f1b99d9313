WITH terms AS (
    SELECT role, 'skill' AS kind, unnest(core_skills) AS term, 2 AS weight FROM role_prototypes
    UNION SELECT role, 'skill', unnest(supporting_skills), 1 FROM role_prototypes
    UNION SELECT role, 'title', lower(unnest(title_keywords)), 0.75 FROM role_prototypes
)
SELECT role, kind, term, role_ord, coalesce(in_cluster, false) AS in_cluster,
    sum(weight)::DOUBLE AS weight,
    if(kind = 'skill', term IN (SELECT skill_id FROM skill_defs), NULL) AS known
FROM terms JOIN role_prototypes USING (role)
WHERE term IS NOT NULL
GROUP BY role, kind, term, role_ord, in_cluster
