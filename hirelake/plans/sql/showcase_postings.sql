SELECT role,
    row_number() OVER (PARTITION BY role ORDER BY ai_inflected DESC, salary_known DESC,
                       monthly_point DESC NULLS LAST, posting_id)::INT AS place,
    posting_id, title, company, upper(source) AS source_text, if(ai_inflected, '✓', '') AS ai_mark,
    coalesce(format('NT${:,}', trunc(monthly_point)::BIGINT), '—') AS monthly_text,
    skill_names[1:80] AS skills_text
FROM lake_postings
WHERE role <> 'other'
QUALIFY place <= 6
