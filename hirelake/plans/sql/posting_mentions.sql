WITH subjects AS (SELECT posting_id AS id, title, jd_text FROM latest_postings),
    spellings AS (SELECT * FROM skill_aliases)
SELECT id AS posting_id, * EXCLUDE (id) FROM (
    -- include mentions_of_subjects
)
