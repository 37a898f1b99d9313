WITH subjects AS (SELECT record_id AS id, salary_raw, seniority_raw FROM raw_postings)
SELECT id AS record_id, * EXCLUDE (id, seniority_years, seniority_band) FROM (
    -- include salary_of_subjects
)
