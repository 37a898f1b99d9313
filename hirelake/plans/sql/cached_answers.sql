SELECT trim(regexp_replace(lower(surface), '[\s\pZ]+', ' ', 'g')) AS folded, skill_id
FROM alias_cache
QUALIFY row_number() OVER (PARTITION BY folded ORDER BY resolved_at DESC, entry_id DESC) = 1
