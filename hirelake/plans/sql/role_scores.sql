WITH fingerprints AS (SELECT posting_id AS id, title, skill_list FROM refined_postings)
SELECT id AS posting_id, * EXCLUDE (id, role_ord) FROM (
    -- include scores_of_fingerprints
)
