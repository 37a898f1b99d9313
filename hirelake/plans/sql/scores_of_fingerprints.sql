-- The score of fingerprints (id, title, skill_list) against every prototype.
SELECT id, role, role_ord,
    len([s FOR s IN skill_list IF list_contains(core_skills, s)])::INT AS core_hits,
    len([s FOR s IN skill_list IF list_contains(supporting_skills, s)])::INT AS support_hits,
    coalesce(len([k FOR k IN title_keywords IF contains(lower(title), lower(k))]) > 0, false)
        AS title_hit,
    (2 * core_hits + support_hits + if(title_hit, 0.75, 0))::DOUBLE AS score
FROM (SELECT id, title, skill_list FROM fingerprints), role_prototypes
WHERE role <> 'other'
