WITH postings AS (
    SELECT role, ai_inflected::INT AS is_ai,
        CASE role WHEN 'backend' THEN 'control' WHEN 'other' THEN 'other' ELSE 'cluster' END
            AS segment
    FROM refined_postings
)
SELECT coalesce(segment, 'all') AS segment, coalesce(role, 'all') AS role, count(*) AS n_postings,
    sum(is_ai)::BIGINT AS ai_inflected, avg(is_ai) AS ai_inflected_share,
    avg(is_ai) - (SELECT avg(is_ai) FROM postings WHERE role = 'backend') AS gap_to_control
FROM postings
GROUP BY ROLLUP (segment, role)
HAVING count(*) > 0
