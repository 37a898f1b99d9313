WITH RECURSIVE steps AS (
    SELECT syllabus_id, 0 AS step, []::VARCHAR[] AS picked, 0::BIGINT AS gain, n_covered
    FROM syllabus_coverage
    UNION ALL
    SELECT syllabus_id, step + 1, list_append(picked, candidate), completes, n_covered + completes
    FROM (
        SELECT syllabus_id, step, picked, n_covered, candidate, count(*) AS demand,
            count(*) FILTER (len(lacking) = 1) AS completes
        FROM (SELECT *, unnest(lacking) AS candidate
              FROM (SELECT steps.*,
                  [s.skill_id FOR s IN untaught IF s.skill_id NOT IN picked] AS lacking
                    FROM steps JOIN syllabus_markets USING (syllabus_id) WHERE step < 5))
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY syllabus_id
                               ORDER BY completes DESC, demand DESC, candidate) = 1
)
SELECT syllabus_id, step, picked[-1] AS skill_id, gain, n_covered FROM steps WHERE step > 0
