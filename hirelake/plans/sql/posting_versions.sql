WITH fetches AS (
    SELECT *, [title, jd_text, salary_raw] AS content FROM refined_records
    WHERE fetched_at IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY posting_id, fetched_at)
), marked AS (
    SELECT *, content IS DISTINCT FROM lag(content)
        OVER (PARTITION BY posting_id ORDER BY fetched_at)
        AS edited
    FROM fetches
), versions AS (
    SELECT posting_id, version, min(fetched_at) AS valid_from, count(*) AS n_fetches, role,
        monthly_point, list_sort(skill_list) AS ids
    FROM (SELECT *,
        sum(edited::INT) OVER (PARTITION BY posting_id ORDER BY fetched_at)::INT AS version
          FROM marked)
    GROUP BY ALL
), linked AS (
    SELECT *, lead(valid_from) OVER life AS valid_to, coalesce(lag(ids) OVER life, ids) AS old_ids
    FROM versions WINDOW life AS (PARTITION BY posting_id ORDER BY version)
)
SELECT posting_id, version, valid_from, valid_to, n_fetches, role, monthly_point,
    coalesce(array_to_string([s FOR s IN ids IF s NOT IN old_ids], ','), '') AS skills_added,
    coalesce(array_to_string([s FOR s IN old_ids IF s NOT IN ids], ','), '') AS skills_removed
FROM linked
