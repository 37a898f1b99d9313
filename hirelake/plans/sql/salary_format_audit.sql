SELECT source, regexp_replace(salary_raw, '\p{Nd}+([,，.]\p{Nd}+)*', '#', 'g') AS pattern,
    count(*) AS n_postings, count(monthly_point) AS n_known,
    count(*) FILTER (monthly_point < 20000) AS n_too_low,
    count(*) FILTER (monthly_point > 500000) AS n_too_high,
    min(monthly_point) AS min_monthly, max(monthly_point) AS max_monthly, min(salary_raw) AS example
FROM latest_postings JOIN parse_salary USING (record_id)
GROUP BY ALL
