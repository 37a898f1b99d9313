WITH uses AS (
    SELECT posting_id, skill_id, alias, count(*) AS n,
        bool_or(in_context OR NOT require_context) AS effective
    FROM skill_mentions JOIN resolved_skills USING (skill_id) GROUP BY ALL
), rivals AS (
    SELECT *, sum(effective::INT) OVER (PARTITION BY posting_id, skill_id) AS n_aliases FROM uses
)
SELECT skill_id, alias, coalesce(sum(n), 0)::BIGINT AS n_mentions, count(posting_id) AS n_postings,
    count(*) FILTER (effective) AS n_effective,
    count(*) FILTER (effective AND n_aliases = 1) AS n_sole,
    count(*) OVER (PARTITION BY alias) > 1 AS shared
FROM skill_aliases LEFT JOIN rivals USING (skill_id, alias)
GROUP BY skill_id, alias
