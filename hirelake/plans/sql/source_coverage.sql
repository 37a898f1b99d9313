SELECT coalesce(source, 'all') AS source, count(*) AS n_postings,
    count(*) / (SELECT count(*) FROM latest_postings) AS share_of_postings,
    count(monthly_point) AS n_salary_known, avg(salary_known::INT) AS salary_coverage
FROM latest_postings JOIN parse_salary USING (record_id)
GROUP BY ROLLUP (source)
HAVING count(*) > 0
