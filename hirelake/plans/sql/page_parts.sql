-- Each chosen page with the lines of its whole body and of the elements that field rules read.
WITH pages AS (
    SELECT DISTINCT response_id, run_id, source, url, fetched_at,
        -- include visible_body
        AS markup
    FROM job_pages
    WHERE response_id IN (SELECT response_id FROM screen_responses WHERE kind = 'page' AND chosen)
), cut AS (
    SELECT * EXCLUDE (markup), [
        [markup],
        regexp_extract_all(markup, '(?is)<h1\b[^>]*>(.*?)(</h1>|$)', 1),
        regexp_extract_all(markup, '(?is)<h2\b[^>]*>(.*?)(</h2>|$)', 1),
        regexp_extract_all(markup, '(?is)<span\b[^>]*>(.*?)(</span>|$)', 1),
        regexp_extract_all(markup, '(?is)<a\s[^>]*href=["'']?/companies/[^>]*>(.*?)(</a>|$)', 1),
        regexp_extract_all(markup,
            '(?is)<\w+\s[^>]*class=(?:"[^"]*|[^\s">]*)salary[^>]*>(.*?)(</(p|div|span)>|$)', 1),
        flatten([regexp_extract_all(header, '(?is)<a\b[^>]*>(.*?)(</a>|$)', 1)
                 FOR header IN regexp_extract_all(markup, '(?is)<header\b[^>]*>(.*?)(</header>|$)',
                     1)])
    ] AS kinds
    FROM pages
), converted AS (
    SELECT * EXCLUDE (kinds), [[
        [line FOR line IN [
            regexp_replace(
                -- include decoded_text
                , '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR encoded IN regexp_split_to_array(
                regexp_replace(
                    regexp_replace(element,
                        '(?i)</?(br|p|div|li|dt|dd|h[1-6]|header|footer)\b[^>]*>',
                                   chr(10), 'g'),
                    '<[^>]*>', '', 'g'),
                '[\r\n\x{2028}\x{2029}]')
        ] IF line <> '']
        FOR element IN kind] FOR kind IN kinds] AS parts
    FROM cut
)
SELECT * EXCLUDE (parts, texts), parts[1][1] AS lines, texts[1][1] AS text, texts[2] AS headings,
    texts[3] AS subheadings, texts[4] AS spans, texts[5] AS company_links,
    texts[6] AS salary_elements, texts[7] AS header_links
FROM (SELECT *,
    [[coalesce(array_to_string(e, chr(10)), '') FOR e IN kind] FOR kind IN parts] AS texts
      FROM converted)
