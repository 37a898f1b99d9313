WITH fingerprints
    AS (SELECT posting_id AS id, NULL::VARCHAR AS title, skill_list FROM refined_postings),
untitled AS (
    -- include roles_of_fingerprints
), suggested AS (
    SELECT posting_id, arg_min(role, role_ord) AS first_hit
    FROM role_scores JOIN role_prototypes USING (role) WHERE title_hit GROUP BY posting_id
)
SELECT coalesce(first_hit, 'none') AS title_role, usual.role, count(*) AS n_postings,
    count(*) / sum(count(*)) OVER (PARTITION BY title_role) AS share_of_title,
    count(*) FILTER (usual.role <> untitled.role) AS n_title_decided
FROM classify_roles usual
JOIN untitled ON untitled.id = usual.posting_id
LEFT JOIN suggested USING (posting_id)
GROUP BY title_role, usual.role
