WITH placed AS (
    SELECT role, ai_inflected, monthly_point, count(*) OVER (PARTITION BY role, ai_inflected) AS n,
        row_number() OVER (PARTITION BY role, ai_inflected ORDER BY monthly_point) AS place
    FROM refined_postings WHERE role <> 'other' AND salary_known
)
SELECT role, trimmed_tail,
    -- include premium_columns
FROM placed, (VALUES ('none'), ('low'), ('high')) tails(trimmed_tail)
WHERE NOT (trimmed_tail = 'low' AND place <= n // 10)
    AND NOT (trimmed_tail = 'high' AND place > n - n // 10)
GROUP BY role, trimmed_tail
HAVING ai_n > 0 AND non_ai_n > 0
