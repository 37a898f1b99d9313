WITH entries AS (
    SELECT *, sent['jobNo'] IS NOT NULL AS opened
    FROM search_list_rows JOIN search_list_entries USING (run_id, keyword_ord, list_pos, keyword)
    UNION ALL BY NAME
    SELECT *, true AS opened, '' AS description FROM search_links_104
), listed AS (
    SELECT entries.*, source, fetched_at
    FROM entries JOIN chosen_searches USING (run_id, keyword_ord)
    WHERE source = '104' AND run_id IN (SELECT run_id FROM blocked_runs)
), pages AS (
    SELECT * FROM page_fields_104 JOIN page_parts USING (response_id, run_id, url)
)
SELECT run_id, keyword_ord, list_pos, source, coalesce(nullif(job_id, ''), title) AS source_job_id,
    url, title, company, coalesce(nullif(description, ''), title) AS jd_text, salary_raw, location,
    seniority_raw, fetched_at
FROM listed WHERE NOT opened
UNION ALL
SELECT run_id, keyword_ord, list_pos, listed.source, job_id, url,
    coalesce(nullif(pages.title, ''), sent['jobName'], ''),
    coalesce(nullif(pages.company, ''), sent['custName'], ''),
    if(contains(text, description), text,
       regexp_replace(concat(text, chr(10), description), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS body,
    coalesce(nullif(salary_label, ''), sent['salaryDesc'], trim(regexp_extract(
        regexp_replace(body, '[\r\x{2028}\x{2029}]', chr(10), 'g'), '.*(薪|待遇|NT\$|TWD).*'))),
    coalesce(nullif(location_label, ''), sent['jobAddrNoDesc'], trim(regexp_extract(
        regexp_replace(body, '[\r\x{2028}\x{2029}]', chr(10), 'g'),
        '.*(台北|新北|桃園|新竹|台中|台南|高雄).*'))),
    coalesce(nullif(seniority_label, ''), sent['periodDesc'], ''),
    coalesce(pages.fetched_at, listed.fetched_at)
FROM listed LEFT JOIN pages USING (run_id, url) WHERE opened
