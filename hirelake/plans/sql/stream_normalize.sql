SELECT line_id, posting_id, event_time, role,
    coalesce(array_to_string(skill_list, ','), '') AS skill_ids, ai_inflected, salary_known,
    monthly_point, seniority_years
FROM refined_events
