WITH settings AS (SELECT unnest(['40', '160', '320', 'off']) AS context_window),
tested AS (
    SELECT context_window, posting_id, skill_id, ai_era,
        bool_or(context_window = 'off' OR NOT require_context
                OR list_contains(cued_within::VARCHAR[], context_window)) AS counts
    FROM settings CROSS JOIN posting_mentions JOIN resolved_skills USING (skill_id) GROUP BY ALL
), fingerprints AS (
    SELECT context_window || ' ' || posting_id AS id, context_window, title,
        coalesce(list(skill_id) FILTER (counts), []) AS skill_list,
        count(*) FILTER (counts AND ai_era) > 0 AS is_ai,
        count(*) FILTER (ai_era) > 0 AS mentions_ai,
        count(*) FILTER (NOT counts) AS n_failed
    FROM settings CROSS JOIN latest_postings LEFT JOIN tested USING (context_window, posting_id)
    GROUP BY ALL
)
SELECT context_window, role, count(*) AS n_postings, count(*) FILTER (is_ai) AS ai_inflected,
    avg(is_ai::INT) AS ai_inflected_share, sum(n_failed)::BIGINT AS n_filtered,
    count(*) FILTER (mentions_ai AND NOT is_ai) AS n_buzz_only
FROM fingerprints JOIN (
    -- include roles_of_fingerprints
) USING (id)
GROUP BY ALL
