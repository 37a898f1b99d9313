SELECT * REPLACE (coalesce(array_to_string(aliases, '|'), '') AS aliases),
    len(aliases)::INT AS n_aliases
FROM resolved_skills
