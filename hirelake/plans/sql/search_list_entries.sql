WITH entries AS (
    SELECT run_id, keyword_ord, list_pos::INT AS list_pos, keyword,
        json_extract(doc, '$.data.list[*]')[list_pos] AS entry
    FROM chosen_searches, range(1, 21) places(list_pos)
    WHERE source = '104'
)
SELECT * EXCLUDE (entry), map_from_entries([
    (field, nullif(entry ->> ('$.' || field), ''))
    FOR field IN ['jobNo', 'link.job', 'job_id', 'jobName', 'title', 'custName', 'company',
                  'description', 'desc', 'salaryDesc', 'salary', 'jobAddrNoDesc', 'addressRegion',
                  'periodDesc']
]) AS sent
FROM entries WHERE entry IS NOT NULL
