WITH lines AS (
    SELECT line_id, run_id, regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
    FROM url_lists
)
SELECT line_id, run_id,
    split_part(CASE WHEN text LIKE '//%' THEN 'https:' WHEN text LIKE '/%'
                    THEN 'https://board104.example' ELSE '' END || text, '?', 1) AS url,
    string_split(rtrim(url, '/'), '/')[-1] AS job_id
FROM lines WHERE text <> '' AND text NOT LIKE '#%'
