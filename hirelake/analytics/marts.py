"""The three serving marts: AI penetration, AI salary premium and skill demand.

The premium and demand marts are built in two steps: refined postings are pre-aggregated into
additive counts (a ``tally``), and the mart is derived from those counts. Streaming jobs update the
marts incrementally by adding and subtracting counts. ``by`` lists additional grouping columns, and
``weight`` is a SQL expression for the number of postings each row represents.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from hirelake.functions.roles import is_reported, role_label
from hirelake.functions.sqltext import listed, sql
from hirelake.operators.quantiles import compute_medians

AI_GROUP = "IF(ai_inflected, 'ai_inflected', 'non_ai') AS `group`"


def role_ai_penetration(
    refined: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute the count and share of each role's postings that require an AI-era skill."""
    ai_count_expr = f"sum(IF(ai_inflected, {weight}, 0))"
    return sql(
        f"""
        SELECT {listed(*by, "role")}, sum({weight}) AS n_postings, {ai_count_expr} AS ai_inflected,
               {ai_count_expr} / sum({weight}) AS ai_inflected_share,
               {role_label("role")} AS role_label
        FROM $refined GROUP BY {listed(*by, "role")}
        """,
        refined=refined,
    )


def ai_premium(refined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute median salary and mean skill count for AI and non-AI postings per reported role."""
    return premium_of_tally(salary_tally(refined, by), by)


def role_skill_demand(refined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and share of each role's postings that require each skill."""
    return demand_of_tally(skill_tally(refined, by), by)


def salary_tally(
    refined: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count postings (``n``) and skills (``n_skills``) by role, AI flag and monthly salary."""
    return sql(
        f"""
        SELECT {listed(*by, "role")}, ai_inflected, salary.monthly_point AS value,
               sum({weight}) AS n, sum({weight} * size(skills)) AS n_skills
        FROM $refined GROUP BY ALL
        """,
        refined=refined,
    )


def premium_of_tally(tally: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the premium mart from pre-aggregated salary counts."""
    group_stats = compute_medians(
        tally, [*by, "role", "ai_inflected"], "sum(n_skills) AS n_skills"
    )
    return group_stats.filter(is_reported("role")).selectExpr(
        *by,
        "role",
        AI_GROUP,
        "n",
        "n_known AS n_salary_known",
        "median AS median_monthly_ntd",
        "n_skills / n AS mean_skill_count",
        f"{role_label('role')} AS role_label",
    )


def skill_tally(
    refined: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count postings (``n``) by role and skill. The row with a null skill holds the role total."""
    return sql(
        f"""
        SELECT {listed(*by, "role")}, skill.*, sum({weight}) AS n
        FROM $refined LATERAL VIEW inline(array_append(skills, NULL)) skill
        GROUP BY ALL
        """,
        refined=refined,
    )


def demand_of_tally(tally: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the demand mart from pre-aggregated skill counts."""
    group_keys = listed(*by, "role")
    return sql(
        f"""
        SELECT {group_keys}, skill_id, name, facet, ai_era, n AS count, n / n_role AS pct_of_role,
               {role_label("role")} AS role_label
        FROM (SELECT *, max(n) OVER (PARTITION BY {group_keys}) AS n_role FROM $tally)
        WHERE skill_id IS NOT NULL
        """,
        tally=tally,
    )


# Mart builders grouped by input: refined postings, salary counts or skill counts.
POSTING_MART_BUILDERS = {
    "role_ai_penetration": role_ai_penetration,
    "ai_premium": ai_premium,
    "role_skill_demand": role_skill_demand,
}
SALARY_COUNT_MART_BUILDERS = {
    "role_ai_penetration": partial(role_ai_penetration, weight="n"),
    "ai_premium": premium_of_tally,
}
SKILL_COUNT_MART_BUILDERS = {"role_skill_demand": demand_of_tally}
