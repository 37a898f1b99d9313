SELECT skill_id, name, facet, facet_name, coalesce(skill.ai_era, facets.ai_era, false) AS ai_era,
    coalesce(require_context, false) AS require_context,
    list_sort(list_distinct([
        nullif(lower(regexp_replace(spelling, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
        FOR spelling IN coalesce(aliases, [])
    ])) AS aliases
FROM skill_defs skill LEFT JOIN skill_facets facets USING (facet)
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY skill_id)
