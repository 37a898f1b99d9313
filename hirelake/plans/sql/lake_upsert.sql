WITH rivals AS (
    SELECT *, true AS stored FROM refined_postings
    UNION ALL BY NAME SELECT *, false AS stored FROM refined_events
)
SELECT posting_id,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY posting_id) THEN 'updated'
         ELSE 'inserted' END AS action,
    fetched_at, title, role, coalesce(array_to_string(skill_list, ','), '') AS skill_ids,
    ai_inflected, monthly_point
FROM rivals
QUALIFY row_number() OVER (PARTITION BY posting_id
                           ORDER BY fetched_at DESC NULLS LAST, stored DESC, line_id DESC) = 1
