SELECT posting_id, role, role NOT IN ('backend', 'other') AS in_cluster, best_prototype, best_score
FROM refined_postings
