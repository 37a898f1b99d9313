WITH fingerprints AS (
    SELECT id, title, [s.skill_id FOR s IN skills IF NOT s.ai_era] AS skill_list
    FROM refined_postings
), both_roles AS (
    SELECT posting.role AS usual, blinded.role AS blind, ai_inflected::INT AS is_ai
    FROM refined_postings posting JOIN (
        -- include roles_of_fingerprints
    ) blinded USING (id)
)
SELECT role, count(*) FILTER (usual = role) AS n_postings,
    avg(is_ai) FILTER (usual = role) AS ai_inflected_share,
    count(*) FILTER (blind = role) AS n_blind,
    avg(is_ai) FILTER (blind = role) AS blind_ai_share,
    count(*) FILTER (usual = role AND blind = role) AS n_stable
FROM both_roles, (SELECT usual AS role FROM both_roles UNION SELECT blind FROM both_roles)
GROUP BY role
