WITH chosen AS (
    SELECT DISTINCT run_id, job_id, fetched_at, if(json_valid(body), body, NULL)::JSON AS doc
    FROM detail_responses
    WHERE response_id IN (SELECT response_id FROM screen_responses WHERE kind = 'detail' AND chosen)
)
SELECT run_id, job_id, fetched_at, coalesce(json_type(doc) = 'OBJECT', false) AS parsed,
    if(json_exists(doc, '$.data'), json_extract(doc, '$.data'), doc) AS detail,
    detail ->> '$.condition.specialty[*]' AS specialty, detail ->> '$.condition.skill[*]' AS skill
FROM chosen
