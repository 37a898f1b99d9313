-- The parsed salary and seniority of subjects (id, salary_raw, seniority_raw).
WITH stated AS (
    SELECT id, salary_raw,
        if(regexp_matches(salary_raw, '面議|面試後|依公司規定|電議|面談'), [], [
            regexp_extract(piece, '\d+(\.\d+)?')::DOUBLE
            FOR piece IN regexp_split_to_array(
                translate(salary_raw, '０１２３４５６７８９,，', '0123456789'), '[~\-—到至]')
            IF regexp_matches(piece, '\d')
        ]) AS figures,
        try_cast(regexp_extract(translate(seniority_raw, '０１２３４５６７８９', '0123456789'),
                                '(\d+)[\s\pZ]*年', 1) AS INT) AS seniority_years
    FROM subjects
)
SELECT id, figures[1] IS NOT NULL AS salary_known,
    CASE
        WHEN NOT salary_known THEN 'unknown'
        WHEN regexp_matches(salary_raw, '年薪|/ ?年|/ ?yr|per year|annual') THEN 'yearly'
        WHEN regexp_matches(salary_raw, '時薪|/ ?hr|/ ?小時|per hour|hourly') THEN 'hourly'
        ELSE 'monthly'
    END AS salary_period,
    figures[1] AS amount_min,
    coalesce(figures[2], if(contains(salary_raw, '以上'), NULL, figures[1])) AS amount_max,
    CASE salary_period WHEN 'yearly' THEN amount_min / 12 WHEN 'hourly' THEN amount_min * 176
        ELSE amount_min END AS monthly_min,
    CASE salary_period WHEN 'yearly' THEN amount_max / 12 WHEN 'hourly' THEN amount_max * 176
        ELSE amount_max END AS monthly_max,
    coalesce((monthly_min + monthly_max) / 2, monthly_min) AS monthly_point,
    seniority_years,
    CASE WHEN seniority_years BETWEEN 0 AND 2 THEN '0-2'
         WHEN seniority_years BETWEEN 3 AND 5 THEN '3-5'
         WHEN seniority_years BETWEEN 6 AND 60 THEN '6+'
         ELSE 'unknown' END AS seniority_band
FROM stated
