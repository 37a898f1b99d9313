-- The role of each of the fingerprints (id, title, skill_list).
WITH scored AS (
    -- include scores_of_fingerprints
)
SELECT id, coalesce(score, 0) AS best_score, if(score > 0, scored.role, NULL) AS best_prototype,
    best_prototype IN (SELECT role FROM reported_roles) AS is_reported,
    if(score >= 2 AND scored.role IN (SELECT role FROM reported_roles), scored.role, 'other')
        AS role
FROM (SELECT id FROM fingerprints) LEFT JOIN scored USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, role_ord) = 1
