"""The AI salary premium: how much more a role pays when it asks for an AI-era skill."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hirelake.analytics.marts import salary_tally
from hirelake.functions.roles import CONTROL_ROLE, ROLES, in_cluster, is_reported
from hirelake.functions.salary import percent_above
from hirelake.functions.seniority import seniority_band
from hirelake.functions.sqltext import listed, literals, sql
from hirelake.operators.quantiles import (
    median_between_expr,
    compute_medians,
    lookup_values_by_rank,
    with_ranks,
)
from hirelake.session import materialize

# With fewer salaries than this in either group, a premium should not be interpreted.
MIN_SAMPLE = 8
# A premium within this many percent of zero counts as flat.
FLAT_THRESHOLD_PCT = 5


def pivot_premium(
    medians: DataFrame, keys: Sequence[str], expected_keys: DataFrame | None = None
) -> DataFrame:
    """Pivot medians by ``ai_inflected`` and add ``premium_pct``.

    Every combination of ``keys`` in ``expected_keys`` gets a row, even without postings.
    """
    if expected_keys is not None:
        medians = medians.unionByName(expected_keys, allowMissingColumns=True)
    return sql(
        f"""
        SELECT *, {percent_above("ai_median", "non_ai_median")} AS premium_pct
        FROM (SELECT {listed(*keys)}, sum(n) AS n_postings,
                     sum(IF(ai_inflected, n_known, 0)) AS ai_n,
                     sum(IF(NOT ai_inflected, n_known, 0)) AS non_ai_n,
                     max(IF(ai_inflected, median, NULL)) AS ai_median,
                     max(IF(NOT ai_inflected, median, NULL)) AS non_ai_median
              FROM $cells GROUP BY {listed(*keys)})
        """,
        cells=medians,
    )


def premium_comparison(premium_mart: DataFrame, min_sample_size: int = 10) -> DataFrame:
    """Return each reported role's AI and non-AI medians, premium, trend and small-sample flag."""
    medians = premium_mart.selectExpr(
        "role",
        "`group` = 'ai_inflected' AS ai_inflected",
        "n",
        "n_salary_known AS n_known",
        "median_monthly_ntd AS median",
    )
    return pivot_premium_by_role(medians).selectExpr(
        "role",
        "ai_median",
        "non_ai_median",
        "ai_n",
        "non_ai_n",
        """CASE WHEN ai_median IS NOT NULL AND non_ai_median IS NOT NULL THEN 'both'
                WHEN ai_median IS NOT NULL THEN 'ai_only'
                WHEN non_ai_median IS NOT NULL THEN 'non_ai_only'
                ELSE 'none' END AS availability""",
        "premium_pct",
        f"""CASE WHEN premium_pct > {FLAT_THRESHOLD_PCT} THEN 'premium'
                 WHEN premium_pct < -{FLAT_THRESHOLD_PCT} THEN 'trails'
                 WHEN premium_pct IS NOT NULL THEN 'flat' END AS trend""",
        f"IF(availability = 'both', least(ai_n, non_ai_n) < {min_sample_size:d}, NULL) AS small_sample",
    )


def pivot_premium_by_role(
    medians: DataFrame, roles: Iterable[str] = ROLES
) -> DataFrame:
    """Apply ``pivot_premium`` by role, returning exactly one row for each of ``roles``."""
    expected_keys = medians.sparkSession.sql(
        f"SELECT explode(array({literals(roles)})) AS role"
    )
    return pivot_premium(
        medians.filter(f"role IN ({literals(roles)})"), ["role"], expected_keys
    )


def premium_vs_control(refined: DataFrame) -> DataFrame:
    """Compare the premium of each cluster role and the pooled ``cluster`` with the control's."""
    histogram = sql(
        f"""
        SELECT pool AS role, ai_inflected, value, sum(n) AS n
        FROM $tally
        LATERAL VIEW explode(IF({in_cluster("role")}, array(role, 'cluster'), array(role))) AS pool
        GROUP BY ALL
        """,
        tally=salary_tally(refined),
    )
    premiums = pivot_premium_by_role(
        compute_medians(histogram, ["role", "ai_inflected"]), (*ROLES, "cluster")
    )
    return sql(
        f"""
        SELECT role, ai_median, non_ai_median, premium_pct,
               control.premium_pct AS control_premium_pct,
               premium_pct - control.premium_pct AS excess_points,
               {percent_above("ai_median", "control.non_ai_median")} AS over_baseline_pct
        FROM (SELECT *, (SELECT struct(premium_pct, non_ai_median)
                         FROM $roles WHERE role = '{CONTROL_ROLE}') AS control
              FROM $roles WHERE role <> '{CONTROL_ROLE}')
        """,
        roles=materialize(premiums),
    )


def premium_by_seniority(refined: DataFrame) -> DataFrame:
    """Compute the premium per role and seniority band to control for experience."""
    histogram = salary_tally(
        refined, [f"{seniority_band('seniority_years')} AS seniority_band"]
    )
    medians = compute_medians(
        histogram, ["role", "seniority_band", "ai_inflected"]
    ).filter(is_reported("role"))
    return pivot_premium(medians, ["role", "seniority_band"]).selectExpr(
        "*", f"least(ai_n, non_ai_n) >= {MIN_SAMPLE} AS interpretable"
    )


def trimmed_premium(refined: DataFrame) -> DataFrame:
    """Compute each role's premium untrimmed and with the bottom or top salary decile trimmed."""
    medians = sql(
        f"""
        SELECT role, trimmed_tail, ai_inflected, sum(n) AS n, max(last - first + 1) AS n_known,
               {median_between_expr("first", "last")} AS median
        FROM $ranked
        LATERAL VIEW stack(3, 'none', 1L, n_known,
                              'low', 1 + n_known DIV 10, n_known,
                              'high', 1L, n_known - n_known DIV 10) AS trimmed_tail, first, last
        WHERE {is_reported("role")}
        GROUP BY role, trimmed_tail, ai_inflected
        """,
        ranked=with_ranks(salary_tally(refined), ["role", "ai_inflected"]),
    )
    premiums = pivot_premium(medians, ["role", "trimmed_tail"])
    return premiums.filter("ai_n > 0 AND non_ai_n > 0").drop("n_postings")


def skill_salary_premium(refined: DataFrame) -> DataFrame:
    """Compare the median salary of a role's postings with and without each skill.

    The postings without a skill are never enumerated. Their k-th salary is the role's (k + w)-th,
    where w is the number of salaries with the skill that rank before it.
    """
    histogram = sql(
        f"""
        SELECT role, skill_id, ai_era, value, count(*) AS n
        FROM (SELECT role, skills, salary.monthly_point AS value FROM $refined)
        LATERAL VIEW inline(IF(value IS NOT NULL AND {is_reported("role")},
                               array_append(skills, NULL), NULL)) skill
        GROUP BY ALL
        """,
        refined=refined,
    )
    ranked = materialize(with_ranks(histogram, ["role", "skill_id"]))
    role_histogram = ranked.filter("skill_id IS NULL")
    median_ranks = sql(
        f"""
        WITH placed AS (
            SELECT own.*, whole.n_known AS n_role, whole.n_known - own.n_known AS n_without,
                   whole.last_rank - own.last_rank AS without_so_far
            FROM $ranked own JOIN $whole_roles whole USING (role, value)
            WHERE own.skill_id IS NOT NULL
        )
        SELECT role, skill_id, ai_era, n_known AS n_with, n_without, n_role AS n_known,
               {median_between_expr("1", "n_known")} AS median_with,
               k + max(IF(without_so_far < k AND n_without > 0, last_rank, 0)) AS rank
        FROM placed LATERAL VIEW explode(array((n_without + 1) DIV 2, n_without DIV 2 + 1)) AS k
        GROUP BY role, skill_id, ai_era, placed.n_known, n_without, n_role, k
        """,
        ranked=ranked,
        whole_roles=role_histogram,
    )
    return sql(
        f"""
        SELECT *, {percent_above("median_with", "median_without")} AS premium_pct,
               least(n_with, n_without) >= {MIN_SAMPLE} AS interpretable
        FROM (SELECT role, skill_id, ai_era, n_with, n_without, median_with,
                     avg(IF(n_without > 0, value, NULL)) AS median_without
              FROM $middles GROUP BY ALL)
        """,
        middles=lookup_values_by_rank(median_ranks, role_histogram, ["role"]),
    )
