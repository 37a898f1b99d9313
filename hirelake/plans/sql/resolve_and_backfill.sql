WITH asked AS (
    SELECT surface, n_uses, skill_id, resolution IN ('cached', 'rejected') AS in_cache,
        CASE resolution WHEN 'miss' THEN 'failed' WHEN 'cached' THEN 'resolved'
                        WHEN 'stale' THEN 'invalid' ELSE 'rejected' END AS outcome
    FROM canonicalize_skill_tags WHERE resolution <> 'alias'
), subjects AS (SELECT record_id AS id, * FROM latest_postings),
spellings AS (
    SELECT skill_id, alias FROM skill_aliases
    UNION SELECT skill_id, surface FROM asked WHERE skill_id IS NOT NULL
), held AS (
    SELECT unnest(skill_list) AS skill_id, false AS revised FROM refined_postings
    UNION ALL SELECT unnest(skill_list), true FROM (
        -- include refined_subjects
    )
)
SELECT surface, n_uses, outcome, in_cache, skill_id,
    if(skill_id IS NULL, NULL, count(*) FILTER (NOT revised)) AS n_before,
    if(skill_id IS NULL, NULL, count(*) FILTER (revised)) AS n_after
FROM asked LEFT JOIN held USING (skill_id)
GROUP BY surface, n_uses, outcome, in_cache, skill_id
