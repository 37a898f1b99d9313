SELECT posting_id, coalesce(array_to_string(skill_list, ','), '') AS skill_ids,
    len(skills)::INT AS skill_count,
    coalesce(array_to_string(list_sort(list_distinct([s.facet FOR s IN skills])), ','), '')
        AS facets_present,
    ai_inflected
FROM refined_postings
