WITH months AS (
    SELECT month, role, count(*) AS n_postings,
        count(*) FILTER (NOT EXISTS (
            SELECT 1 FROM monthly_snapshots earlier
            WHERE earlier.posting_id = posting.posting_id AND earlier.month < posting.month
        )) AS n_new,
        count(*) FILTER (posting.ai_inflected) AS ai_inflected,
        avg(posting.ai_inflected::INT) AS ai_inflected_share
    FROM monthly_snapshots posting GROUP BY month, role
)
SELECT this.*, this.ai_inflected_share - before.ai_inflected_share AS share_change
FROM months this
LEFT JOIN months before ON before.role = this.role AND before.month = this.month - INTERVAL 1 MONTH
