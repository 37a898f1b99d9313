SELECT posting_id, source, title, company, role, ai_inflected, seniority_years, posted_date,
    coalesce(array_to_string(skill_list, ','), '') AS skill_ids,
    coalesce(array_to_string([s.name FOR s IN skills], ', '), '') AS skill_names,
    coalesce(array_to_string([s.facet FOR s IN skills], ','), '') AS facets_present,
    salary_known, salary_period, monthly_min, monthly_max, monthly_point
FROM refined_postings
