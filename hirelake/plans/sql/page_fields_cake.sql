SELECT response_id, run_id, url, coalesce(headings[1], '') AS title,
    coalesce(nullif(subheadings[1], ''), company_links[1], '') AS company,
    coalesce([
        candidate FOR candidate IN [
            [s FOR s IN spans IF s ILIKE '%TWD%'][1], [s FOR s IN spans IF s ILIKE '%NT$%'][1],
            salary_elements[1]
        ] || lines
        IF regexp_matches(regexp_replace(candidate, '[\s\pZ]+', ' ', 'g'),
            '(?i)月薪|年薪|時薪|面議|negotiable|TWD ?/ ?月|\p{Nd},* ?\+? ?(TWD|NT\$|NTD|新台幣)')
    ][1], '') AS salary_raw,
    coalesce([
        line FOR line IN lines IF length(line) < 80 AND regexp_matches(line,
            '台北|新北|桃園|新竹|台中|台南|高雄|Taipei|Hsinchu|Taichung|Kaohsiung|remote|遠端')
    ][1], '') AS location
FROM page_parts WHERE source = 'cake'
