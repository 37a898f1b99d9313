WITH uses AS (
    SELECT job_id, trim(regexp_replace(lower(unnest(list_concat(specialty, skill))),
                                       '[\s\pZ]+', ' ', 'g')) AS surface
    FROM parsed_details
), by_alias AS (
    SELECT regexp_replace(alias, '[\s\pZ]+', ' ', 'g') AS surface, min(skill_id) AS skill_id
    FROM skill_aliases GROUP BY ALL
)
SELECT surface,
    CASE WHEN by_alias.skill_id IS NOT NULL THEN 'alias' WHEN folded IS NULL THEN 'miss'
         WHEN answer.skill_id IS NULL THEN 'rejected' WHEN known.skill_id IS NOT NULL THEN 'cached'
         ELSE 'stale' END AS resolution,
    coalesce(by_alias.skill_id, known.skill_id) AS skill_id,
    count(*) AS n_uses, count(DISTINCT job_id) AS n_jobs
FROM uses
LEFT JOIN by_alias USING (surface)
LEFT JOIN cached_answers answer ON folded = surface
LEFT JOIN resolved_skills known ON known.skill_id = answer.skill_id
WHERE surface <> ''
GROUP BY ALL
