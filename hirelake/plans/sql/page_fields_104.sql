WITH pages AS (
    SELECT *,
        [name FOR name IN header_links[1:10] IF name NOT IN ('104人力銀行', '翻譯', '請選取語言')
            AND regexp_matches(name, '公司|股份|有限|銀行|科技|集團|Inc|Ltd|Co\.')] AS names,
        ['工作待遇', '上班地點', '工作經歷'] AS captions,
        [if(next NOT IN captions, next, '')
         FOR next IN [lines[list_position(lines, caption) + 1] FOR caption IN captions]] AS stated
    FROM page_parts WHERE source = '104'
)
SELECT response_id, run_id, url, coalesce(nullif(headings[1], ''), lines[1], '') AS title,
    coalesce([a FOR a IN names IF length(a) = list_max([length(b) FOR b IN names])][1], '')
        AS company,
    stated[1] AS salary_label, stated[2] AS location_label, stated[3] AS seniority_label,
    regexp_extract(text, '.*(薪|待遇|NT\$|TWD).*') AS salary_hint,
    regexp_extract(text, '.*(台北|新北|桃園|新竹|台中|台南|高雄).*') AS location_hint
FROM pages
