WITH marked AS (
    SELECT role, skill_id, ai_era, list_contains(skill_list, skill_id) AS held,
        month >= (SELECT max(month) FROM monthly_snapshots) - INTERVAL 2 MONTH AS recent
    FROM monthly_snapshots CROSS JOIN resolved_skills WHERE role <> 'other'
), counts AS (
    SELECT role, skill_id, ai_era,
        count(*) FILTER (recent AND held) AS n_recent, count(*) FILTER (recent) AS all_recent,
        count(*) FILTER (NOT recent AND held) AS n_earlier,
        count(*) FILTER (NOT recent) AS all_earlier,
        n_recent * all_earlier - n_earlier * all_recent AS rise
    FROM marked GROUP BY role, skill_id, ai_era
)
SELECT role, row_number() OVER (PARTITION BY role ORDER BY rise DESC, skill_id)::INT AS skill_rank,
    skill_id, ai_era, n_recent, n_recent / all_recent AS recent_share,
    n_earlier / all_earlier AS earlier_share, recent_share - earlier_share AS share_gain
FROM counts
WHERE n_recent >= 5 AND all_earlier > 0 AND rise > 0
QUALIFY skill_rank <= 5
