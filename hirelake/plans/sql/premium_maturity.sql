WITH months AS (SELECT DISTINCT month FROM monthly_snapshots),
known_then AS (
    SELECT months.month, role, ai_inflected, monthly_point
    FROM months JOIN refined_records record ON record.month <= months.month
    QUALIFY row_number() OVER (PARTITION BY months.month, posting_id
                               ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT month, role,
    -- include premium_columns
FROM months CROSS JOIN reported_roles LEFT JOIN known_then USING (month, role)
GROUP BY month, role
