WITH shares AS (
    SELECT month, role, skill_id, count(*) FILTER (list_contains(skill_list, skill_id)) AS count,
        avg(list_contains(skill_list, skill_id)::INT) AS share
    FROM monthly_snapshots CROSS JOIN resolved_skills GROUP BY ALL
)
SELECT this.*, before.share AS prev_share, this.share - before.share AS share_change
FROM shares this
LEFT JOIN shares before ON before.role = this.role AND before.skill_id = this.skill_id
    AND before.month = this.month - INTERVAL 1 MONTH
WHERE this.count > 0 OR before.count > 0
