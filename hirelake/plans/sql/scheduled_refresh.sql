WITH subjects AS (
    SELECT source || ':' || source_job_id AS id, *,
        count(*) OVER (PARTITION BY source, source_job_id) AS n_events
    FROM collected_postings
    QUALIFY row_number() OVER (PARTITION BY source, source_job_id
                               ORDER BY fetched_at DESC NULLS LAST, run_id DESC, seq DESC) = 1
), spellings AS (SELECT * FROM skill_aliases)
SELECT id AS posting_id, n_events, fetched_at, title, role,
    coalesce(array_to_string(skill_list, ','), '') AS skill_ids, ai_inflected, monthly_point,
    count(*) OVER (PARTITION BY role) AS role_postings
FROM (
    -- include refined_subjects
)
