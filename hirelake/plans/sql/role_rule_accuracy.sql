WITH labels AS (
    SELECT posting_id, first(role ORDER BY labelled_at DESC NULLS LAST, role) AS label
    FROM role_labels
    WHERE role = 'other' OR role IN (SELECT role FROM reported_roles)
    GROUP BY posting_id
), judged AS (
    SELECT label, role AS predicted FROM labels JOIN classify_roles USING (posting_id)
)
SELECT role, count(*) FILTER (label = role) AS n_labelled,
    count(*) FILTER (predicted = role) AS n_predicted,
    count(*) FILTER (label = role AND predicted = role) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS precision, n_correct / nullif(n_labelled, 0) AS recall,
    2 * n_correct / (n_labelled + n_predicted) AS f1
FROM judged, (SELECT label AS role FROM judged UNION SELECT predicted FROM judged)
GROUP BY role
