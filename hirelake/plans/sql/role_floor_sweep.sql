WITH ties AS (
    SELECT posting_id FROM role_scores JOIN classify_roles USING (posting_id)
    WHERE score = best_score AND score > 0 GROUP BY posting_id HAVING count(*) > 1
)
SELECT score_floor, if(is_reported AND best_score >= score_floor, best_prototype, 'other') AS role,
    count(*) AS n_postings, avg(ai_inflected::INT) AS ai_inflected_share,
    count(ties.posting_id) AS n_tied
FROM refined_postings LEFT JOIN ties USING (posting_id),
    unnest([0, 1, 2, 3, 4, 6]) floors(score_floor)
GROUP BY 1, 2
