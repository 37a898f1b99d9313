WITH postings AS (
    SELECT *, trim(regexp_replace(lower(company), '[\s\pZ]+', ' ', 'g')) AS employer,
        count(*) OVER (PARTITION BY employer, role) AS n_in_role
    FROM refined_postings
)
SELECT employer, count(*) AS n_postings,
    count(*) / (SELECT count(*) FROM postings) AS share_of_postings,
    avg(ai_inflected::INT) AS ai_inflected_share,
    first(role ORDER BY n_in_role DESC, role) AS top_role,
    len(list_distinct(flatten(list(skill_list)))) AS n_skills,
    median(monthly_point) AS median_monthly_ntd
FROM postings GROUP BY employer
