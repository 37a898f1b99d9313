WITH kept AS (
    SELECT role, skill_id, name, ai_era, count, pct_of_role * 100 AS pct,
        row_number() OVER (PARTITION BY role, ai_era ORDER BY count DESC, name, skill_id)::INT
            AS side_rank
    FROM role_skill_demand
    QUALIFY side_rank <= if(ai_era, 5, 10)
)
SELECT *, (count(*) OVER (PARTITION BY role) + 1
    - row_number() OVER (PARTITION BY role ORDER BY count DESC, name, skill_id))::INT AS plot_order
FROM kept
