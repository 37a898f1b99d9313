WITH RECURSIVE folded AS (
    SELECT posting_id, source, split_part(url, '?', 1) AS address,
        trim(regexp_replace(lower(company), '[\s\pZ]+', ' ', 'g')) AS employer,
        trim(regexp_replace(lower(jd_text), '[\s\pZ]+', ' ', 'g')) AS text
    FROM latest_postings
), links AS (
    SELECT a.posting_id AS here, b.posting_id AS there
    FROM folded a JOIN folded b USING (address) WHERE address <> ''
    UNION
    SELECT a.posting_id, b.posting_id
    FROM folded a JOIN folded b USING (employer, text) WHERE employer <> '' AND text <> ''
), reached AS (
    SELECT posting_id, posting_id AS here FROM folded
    UNION
    SELECT posting_id, there FROM reached JOIN links USING (here)
)
SELECT reached.posting_id, min(here) AS group_id, count(*) AS group_size,
    count(DISTINCT source)::INT AS n_sources
FROM reached JOIN folded ON folded.posting_id = here
GROUP BY ALL
