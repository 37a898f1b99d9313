WITH shown AS (
    SELECT *, format('NT${:,}', trunc(ai_median)::BIGINT) AS ai_text,
        format('NT${:,}', trunc(non_ai_median)::BIGINT) AS non_ai_text
    FROM role_ai_penetration
    JOIN reported_roles USING (role, role_label)
    JOIN premium_comparison USING (role)
)
SELECT role, role_label, role_order, role_order = min(role_order) OVER () AS is_default, n_postings,
    ai_inflected_share * 100 AS ai_share_pct,
    coalesce(ai_text || ' / ' || non_ai_text, ai_text, non_ai_text, '—') AS salary_text,
    CASE availability
        WHEN 'both' THEN coalesce(format('{:+.0f}%', premium_pct), '')
        WHEN 'ai_only' THEN 'no non-AI baseline'
        WHEN 'non_ai_only' THEN 'no AI baseline'
        ELSE 'no salary data'
    END AS salary_note
FROM shown
