SELECT *, ai_n >= 8 AND non_ai_n >= 8 AS interpretable
FROM (
    SELECT role, seniority_band, count(*) AS n_postings,
        -- include premium_columns
    FROM refined_postings WHERE role <> 'other' GROUP BY role, seniority_band
)
