WITH compared AS (
    SELECT role,
        -- include premium_columns
    FROM reported_roles LEFT JOIN refined_postings USING (role)
    GROUP BY role
)
SELECT role, ai_median, non_ai_median, ai_n, non_ai_n,
    CASE WHEN ai_n > 0 AND non_ai_n > 0 THEN 'both' WHEN ai_n > 0 THEN 'ai_only'
         WHEN non_ai_n > 0 THEN 'non_ai_only' ELSE 'none' END AS availability,
    premium_pct,
    CASE WHEN abs(premium_pct) <= 5 THEN 'flat' WHEN premium_pct > 0 THEN 'premium'
         WHEN premium_pct < 0 THEN 'trails' END AS trend,
    nullif(least(ai_n, non_ai_n), 0) < 10 AS small_sample
FROM compared
