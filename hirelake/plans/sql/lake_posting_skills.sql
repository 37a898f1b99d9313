SELECT posting_id, skill_id, role, name, facet, ai_era
FROM (SELECT posting_id, role, unnest(skills, recursive := true) FROM refined_postings)
