SELECT syllabus_id, target_role, count(posting_id) AS n_postings,
    count(*) FILTER (len(untaught) = 0) AS n_covered,
    count(*) FILTER (len(untaught) = 1) AS n_one_short,
    count(*) FILTER (list_bool_and([s.ai_era FOR s IN untaught])) AS n_only_ai_short,
    avg(1 - len(untaught) / len(skills)) AS mean_coverage
FROM syllabus_markets GROUP BY ALL
