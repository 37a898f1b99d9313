WITH postings AS (
    SELECT role, ai_inflected AS is_ai, if(role = 'other', NULL, monthly_point) AS pay
    FROM current_events
)
SELECT role, count(*) AS n_postings, count(*) FILTER (is_ai) AS ai_inflected,
    avg(is_ai::INT) AS ai_inflected_share,
    count(pay) FILTER (is_ai) AS ai_n, count(pay) FILTER (NOT is_ai) AS non_ai_n,
    median(pay) FILTER (is_ai) AS ai_median, median(pay) FILTER (NOT is_ai) AS non_ai_median
FROM postings GROUP BY role
