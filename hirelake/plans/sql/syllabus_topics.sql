WITH items AS (
    SELECT syllabus_id, 'taught' AS list_name, unnest(taught) AS topic FROM syllabi
    UNION SELECT syllabus_id, 'untracked', unnest(untracked) FROM syllabi
), subjects AS (SELECT DISTINCT topic AS id, '' AS title, topic AS jd_text FROM items),
spellings AS (SELECT * FROM skill_aliases),
mapped AS (
    SELECT 'taught' AS list_name, skill_id AS topic, 'tracked' AS status, skill_id AS skill_ids
    FROM resolved_skills
    UNION ALL
    SELECT 'untracked', id, 'mappable', string_agg(DISTINCT skill_id, ',' ORDER BY skill_id) FROM (
        -- include mentions_of_subjects
    ) GROUP BY id
)
SELECT syllabus_id, list_name, topic,
    coalesce(status, if(list_name = 'taught', 'unknown_id', 'untracked')) AS status,
    coalesce(skill_ids, '') AS skill_ids
FROM items LEFT JOIN mapped USING (list_name, topic)
WHERE topic IS NOT NULL
