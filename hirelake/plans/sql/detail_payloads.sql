SELECT run_id, job_id, parsed,
    concat_ws(chr(10),
        nullif(detail ->> '$.jobDetail.jobDescription', ''),
        nullif(detail ->> '$.condition.other', ''),
        nullif(array_to_string(specialty, ' '), ''), nullif(array_to_string(skill, ' '), ''))
            AS jd_text,
    coalesce(detail ->> '$.salary', '') AS salary_raw,
    coalesce(detail ->> '$.address', '') AS location,
    coalesce(detail ->> '$.condition.workExp', '') AS seniority_raw
FROM parsed_details
