"""Single-pass approximate aggregations with fixed memory per group, for large corpora."""

from pyspark.sql import DataFrame

from hirelake.analytics.marts import AI_GROUP
from hirelake.functions.sqltext import listed, sql
from hirelake.functions.text import fold
from hirelake.functions.times import utc_date

PERCENTILES = (10, 25, 50, 75, 90)


def approx_salary_quantiles(refined: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate salary percentiles per role and AI group; rank error is about 1 / ``accuracy``."""
    fractions = listed(*(f"{percentile / 100}D" for percentile in PERCENTILES))
    columns = listed(
        *(f"cuts[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES))
    )
    return sql(
        f"""
        SELECT role, {AI_GROUP}, n_salary_known, {columns}
        FROM (SELECT role, ai_inflected, count(pay) AS n_salary_known,
                     percentile_approx(pay, array({fractions}), {accuracy:d}) AS cuts
              FROM (SELECT role, ai_inflected, salary.monthly_point AS pay FROM $refined)
              GROUP BY role, ai_inflected)
        WHERE n_salary_known > 0
        """,
        refined=refined,
    )


def approx_skill_reach(records: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct postings and employers per skill and month from records with ``skills``.

    Each month gets HyperLogLog sketches of 2 ** ``precision`` registers, which merge into the
    period ``all`` without a second pass.
    """
    month = f"left(string({utc_date('fetched_at')}), 7)"
    return sql(
        f"""
        WITH months AS (
            SELECT skill_id, month, count(*) AS n,
                   hll_sketch_agg(posting_id, {precision:d}) AS postings,
                   hll_sketch_agg(employer, {precision:d}) AS employers
            FROM (SELECT posting_id, nullif({fold("company")}, '') AS employer, skills,
                         coalesce({month}, 'unknown') AS month
                  FROM $records)
            LATERAL VIEW explode(skills.skill_id) AS skill_id
            GROUP BY skill_id, month
        )
        SELECT skill_id, period, sum(n) AS n_records,
               hll_sketch_estimate(hll_union_agg(postings)) AS approx_postings,
               hll_sketch_estimate(hll_union_agg(employers)) AS approx_employers
        FROM months LATERAL VIEW explode(array(month, 'all')) AS period
        GROUP BY skill_id, period
        """,
        records=records,
    )
