SELECT run_id, keyword_ord, list_pos, keyword,
    regexp_replace(coalesce(sent['jobNo'], sent['link.job'], sent['job_id'], ''), '^job/', '')
        AS job_id,
    coalesce('https://board104.example/job/' || nullif(job_id, ''), '') AS url,
    coalesce(sent['jobName'], sent['title'], '') AS title,
    coalesce(sent['custName'], sent['company'], '') AS company,
    coalesce(sent['description'], sent['desc'], '') AS description,
    coalesce(sent['salaryDesc'], sent['salary'], '') AS salary_raw,
    coalesce(sent['jobAddrNoDesc'], sent['addressRegion'], '') AS location,
    coalesce(sent['periodDesc'], '') AS seniority_raw
FROM search_list_entries
