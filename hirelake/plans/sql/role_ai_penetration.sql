SELECT role, count(*) AS n_postings, count(*) FILTER (posting.ai_inflected) AS ai_inflected,
    avg(posting.ai_inflected::INT) AS ai_inflected_share,
    coalesce(role_label, 'Other') AS role_label
FROM refined_postings posting LEFT JOIN reported_roles USING (role)
GROUP BY ALL
