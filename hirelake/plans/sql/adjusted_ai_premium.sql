WITH postings AS (
    SELECT role, ai_inflected::INT AS x, seniority_years AS z, ln(monthly_point) AS y
    FROM refined_postings
    WHERE role <> 'other' AND monthly_point BETWEEN 20000 AND 500000 AND seniority_years <= 60
), sums AS (
    SELECT role, count(*) AS n, sum(x)::BIGINT AS n_ai, avg(x) AS mx, avg(z) AS mz, avg(y) AS my,
        n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(z * z) - sum(z) * sum(z) AS zz,
        n * sum(x * z) - sum(x) * sum(z) AS xz, n * sum(x * y) - sum(x) * sum(y) AS xy,
        n * sum(z * y) - sum(z) * sum(y) AS zy
    FROM postings GROUP BY role
), solved AS (
    SELECT *, if(n >= 8, nullif(xx * zz - xz * xz, 0), NULL) AS determinant,
        (xy * zz - zy * xz) / determinant AS ai_coef,
        (zy * xx - xy * xz) / determinant AS seniority_coef
    FROM sums
)
SELECT role, n, n_ai, my - ai_coef * mx - seniority_coef * mz AS intercept, ai_coef, seniority_coef,
    100 * (exp(ai_coef) - 1) AS adjusted_premium_pct
FROM solved
