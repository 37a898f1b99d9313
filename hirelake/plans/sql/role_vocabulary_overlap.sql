WITH roles AS (
    SELECT role, count(*) AS n, sqrt(sum(pct_of_role ** 2)) AS norm
    FROM role_skill_demand GROUP BY role
), common AS (
    SELECT a.role AS role_a, b.role AS role_b, count(*) AS n,
        sum(a.pct_of_role * b.pct_of_role) AS dot
    FROM role_skill_demand a JOIN role_skill_demand b USING (skill_id) GROUP BY ALL
)
SELECT a.role AS role_a, b.role AS role_b, coalesce(common.n, 0) AS n_shared,
    n_shared / (a.n + b.n - n_shared) AS jaccard, coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM roles a JOIN roles b ON a.role < b.role
LEFT JOIN common ON common.role_a = a.role AND common.role_b = b.role
