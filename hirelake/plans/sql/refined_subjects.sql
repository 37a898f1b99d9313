-- The subjects (id and a posting's fields) with their skills, role, salary and seniority.
WITH mentioned AS (
    -- include mentions_of_subjects
), held AS (
    SELECT DISTINCT id, skill_id, name, facet, ai_era
    FROM mentioned JOIN resolved_skills USING (skill_id)
    WHERE NOT require_context OR list_contains(cued_within, 160)
), listed AS (
    SELECT id, list({skill_id: skill_id, name: name, facet: facet, ai_era: ai_era}
                    ORDER BY facet, lower(name), skill_id) AS found
    FROM held GROUP BY id
), fingerprints AS MATERIALIZED (
    SELECT subjects.*, coalesce(found, []) AS skills, [s.skill_id FOR s IN skills] AS skill_list,
        list_contains([s.ai_era FOR s IN skills], true) AS ai_inflected
    FROM subjects LEFT JOIN listed USING (id)
), classified AS (
    -- include roles_of_fingerprints
), paid AS (
    -- include salary_of_subjects
)
SELECT * FROM fingerprints JOIN classified USING (id) JOIN paid USING (id)
