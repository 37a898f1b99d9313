WITH pools AS (
    SELECT 'cluster' AS role,
        -- include premium_columns
    FROM refined_postings WHERE role NOT IN ('backend', 'other')
    UNION ALL BY NAME
    SELECT * FROM premium_comparison WHERE role <> 'backend'
)
SELECT pools.role, pools.ai_median, pools.non_ai_median, pools.premium_pct,
    control.premium_pct AS control_premium_pct,
    pools.premium_pct - control.premium_pct AS excess_points,
    (pools.ai_median - control.non_ai_median) / nullif(control.non_ai_median, 0) * 100
        AS over_baseline_pct
FROM pools JOIN premium_comparison control ON control.role = 'backend'
