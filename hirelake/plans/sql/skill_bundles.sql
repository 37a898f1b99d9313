WITH RECURSIVE items AS (
    SELECT posting_id, role, skill_id, ai_era::INT AS is_ai
    FROM lake_posting_skills
    SEMI JOIN (SELECT * FROM role_skill_demand WHERE count >= 5 AND pct_of_role >= 0.02)
        USING (role, skill_id)
), subsets AS (
    SELECT posting_id, role, [skill_id] AS ids, is_ai AS n_ai FROM items
    UNION ALL
    SELECT posting_id, role, list_append(ids, skill_id), n_ai + is_ai
    FROM subsets JOIN items USING (posting_id, role)
    WHERE len(ids) < 5 AND skill_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY role, ids, skill_id) >= 5
)
SELECT role, array_to_string(ids, ',') AS skill_ids, len(ids)::INT AS bundle_size,
    count(*) AS n_postings, count(*) / whole.n_postings AS support
FROM subsets JOIN role_ai_penetration whole USING (role)
WHERE n_ai BETWEEN 1 AND len(ids) - 1
GROUP BY role, ids, whole.n_postings
HAVING count(*) * 50 >= whole.n_postings
