"""Month-by-month trends over refined ``monthly_snapshots``.

A posting has at most one snapshot per month, so the number of months bounds the window sizes.
"""

from pyspark.sql import DataFrame

from hirelake.analytics.marts import salary_tally, skill_tally
from hirelake.analytics.premium import pivot_premium
from hirelake.functions.roles import ROLES, is_reported
from hirelake.functions.sqltext import literals, sql
from hirelake.operators.quantiles import compute_medians
from hirelake.operators.ranking import top_n_per_group
from hirelake.session import materialize


def penetration_trend(snapshots: DataFrame) -> DataFrame:
    """Compute total and new postings, AI share and its month-over-month change for each role."""
    return sql(
        """
        WITH months AS (
            SELECT month, role, count(*) AS n_postings, count_if(month = first_month) AS n_new,
                   count_if(ai_inflected) AS ai_inflected,
                   count_if(ai_inflected) / count(*) AS ai_inflected_share
            FROM (SELECT month, role, ai_inflected,
                         min(month) OVER (PARTITION BY posting_id) AS first_month
                  FROM $snapshots)
            GROUP BY month, role
        )
        SELECT *, IF(lag(month) OVER time = add_months(month, -1),
                     ai_inflected_share - lag(ai_inflected_share) OVER time, NULL) AS share_change
        FROM months WINDOW time AS (PARTITION BY role ORDER BY month)
        """,
        snapshots=snapshots,
    )


def skill_trend(snapshots: DataFrame) -> DataFrame:
    """Compute each skill's monthly share of a role's postings and its month-over-month change."""
    return sql(
        """
        WITH paired AS (
            SELECT add_months(month, shift) AS month, role, skill_id,
                   sum(IF(shift = 0, n, 0)) AS n, sum(IF(shift = 1, n, 0)) AS n_before
            FROM $tally LATERAL VIEW explode(array(0, 1)) AS shift GROUP BY ALL
        ), shares AS (
            SELECT month, role, skill_id, n AS count,
                   try_divide(n, max(n) OVER whole_role) AS share,
                   try_divide(n_before, max(n_before) OVER whole_role) AS prev_share
            FROM paired WINDOW whole_role AS (PARTITION BY month, role)
        )
        SELECT *, share - prev_share AS share_change
        FROM shares WHERE skill_id IS NOT NULL AND share IS NOT NULL
        """,
        tally=skill_tally(snapshots, ["month"]),
    )


def emerging_skills(
    snapshots: DataFrame, recent_months: int = 3, min_recent: int = 5, limit: int = 5
) -> DataFrame:
    """Return each reported role's top skills by share gain from earlier months to recent ones."""
    rising_skills = sql(
        f"""
        WITH dated AS (
            SELECT *,
                   month > (SELECT add_months(max(month), -{recent_months:d}) FROM $tally) AS recent
            FROM $tally WHERE {is_reported("role")}
        ), periods AS (
            SELECT role, skill_id, ai_era, sum(IF(recent, n, 0)) AS n_recent,
                   sum(IF(recent, 0, n)) AS n_earlier
            FROM dated GROUP BY ALL
        ), totals AS (
            SELECT *, max(n_recent) OVER whole_role AS all_recent,
                   max(n_earlier) OVER whole_role AS all_earlier
            FROM periods WINDOW whole_role AS (PARTITION BY role)
        ), gains AS (
            -- The gain times both totals: a whole number, so equal gains tie exactly.
            SELECT *, cast(n_recent AS decimal(18)) * all_earlier
                      - cast(n_earlier AS decimal(18)) * all_recent AS exact_gain
            FROM totals
        )
        SELECT * FROM gains WHERE n_recent >= {min_recent:d} AND exact_gain > 0
        """,
        tally=materialize(skill_tally(snapshots, ["month"])),
    )
    return top_n_per_group(
        rising_skills, ["role"], "exact_gain DESC, skill_id", limit, "skill_rank"
    ).selectExpr(
        "role",
        "skill_rank",
        "skill_id",
        "ai_era",
        "n_recent",
        "n_recent / all_recent AS recent_share",
        "n_earlier / all_earlier AS earlier_share",
        "recent_share - earlier_share AS share_gain",
    )


def premium_maturity(snapshots: DataFrame) -> DataFrame:
    """Compute each reported role's point-in-time premium as of every month end.

    A snapshot is valid until the posting's next one. Snapshots are pre-aggregated by validity
    interval, so only the counts are exploded across the months they cover.
    """
    intervals = snapshots.selectExpr(
        "*", "lead(month) OVER (PARTITION BY posting_id ORDER BY month) AS until"
    )
    salary_counts = materialize(salary_tally(intervals, ["month AS since", "until"]))
    histogram = sql(
        """
        SELECT month, role, ai_inflected, value, sum(n) AS n
        FROM (SELECT *, (SELECT collect_set(since) FROM $tally) AS months
              FROM $tally WHERE value IS NOT NULL)
        LATERAL VIEW explode(months) AS month
        WHERE month >= since AND (until IS NULL OR month < until)
        GROUP BY ALL
        """,
        tally=salary_counts,
    )
    expected_keys = sql(
        f"""
        SELECT month, explode(array({literals(ROLES)})) AS role
        FROM (SELECT DISTINCT since AS month FROM $tally)
        """,
        tally=salary_counts,
    )
    medians = compute_medians(histogram, ["month", "role", "ai_inflected"]).filter(
        is_reported("role")
    )
    return pivot_premium(medians, ["month", "role"], expected_keys).drop("n_postings")
