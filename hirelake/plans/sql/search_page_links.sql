WITH pages AS (
    SELECT *, regexp_extract_all(
        -- include visible_body
        , '(?i)<a\s(?:[^>]*\s)?href=("[^">]*"|''[^''>]*'')[^>]*>', 1) AS quoted
    FROM chosen_searches
)
SELECT source, run_id, keyword_ord, keyword, doc, place,
    -- include decoded_text
    AS link
FROM (SELECT *, unnest(quoted)[2:-2] AS encoded, unnest(range(len(quoted))) AS place FROM pages)
