WITH subjects AS (SELECT run_id || ' ' || seq AS id, * FROM collected_postings),
spellings AS (SELECT * FROM skill_aliases),
postings AS (
    -- include refined_subjects
)
SELECT run_id, role, count(*) AS n_postings,
    count(*) FILTER (postings.ai_inflected) AS ai_inflected,
    avg(postings.ai_inflected::INT) AS ai_inflected_share,
    median(monthly_point) FILTER (postings.ai_inflected AND role <> 'other') AS ai_median,
    median(monthly_point) FILTER (NOT postings.ai_inflected AND role <> 'other') AS non_ai_median,
    len(list_distinct(flatten(list(skill_list)))) AS n_skills
FROM postings GROUP BY run_id, role
