"""Skill demand reports by role."""

from itertools import combinations

from pyspark.sql import DataFrame

from hirelake.functions.roles import ROLE_LABELS, is_reported
from hirelake.functions.sqltext import listed, literal, sql
from hirelake.operators.ranking import top_n_per_group

_DEMAND_ORDER = "count DESC, name, skill_id"


def top_skills(demand: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most in-demand skills for each reported role."""
    ranked_skills = top_n_per_group(
        demand, ["role"], _DEMAND_ORDER, limit, "skill_rank"
    )
    return ranked_skills.filter(is_reported("role")).selectExpr(
        "role",
        "skill_rank",
        "skill_id",
        "name",
        "count",
        "pct_of_role * 100 AS pct",
        "IF(ai_era, 'AI-era', 'Foundational') AS skill_type",
    )


def top_skills_mixed(
    demand: DataFrame, n_foundational: int = 10, n_ai_era: int = 5
) -> DataFrame:
    """Return each role's top foundational and AI-era skills, ranked separately so both appear."""
    return sql(
        f"""
        SELECT role, skill_id, name, ai_era, count, pct_of_role * 100 AS pct, side_rank,
               row_number() OVER (PARTITION BY role ORDER BY count, name DESC, skill_id DESC)
                   AS plot_order
        FROM (SELECT *, row_number() OVER (PARTITION BY role, ai_era ORDER BY {_DEMAND_ORDER})
                            AS side_rank
              FROM $demand)
        WHERE side_rank <= IF(ai_era, {n_ai_era:d}, {n_foundational:d})
        """,
        demand=demand,
    )


def skills_for_role(demand: DataFrame, role: str) -> DataFrame:
    """Rank all of a role's skills by demand. An unknown role returns no rows."""
    return demand.filter(f"role = {literal(role)}").selectExpr(
        "role",
        "skill_id",
        f"row_number() OVER (PARTITION BY role ORDER BY {_DEMAND_ORDER}) AS skill_rank",
        "name",
        "facet",
        "ai_era",
        "count",
        "pct_of_role",
    )


def facet_demand(refined: DataFrame, facets: DataFrame) -> DataFrame:
    """Aggregate demand by role and skill facet, including each facet's top skill.

    Relies on each posting's skills being sorted by facet. A posting is counted once per facet, on
    that facet's first skill, and once per role, on its first skill (or a null row if it has none).
    """
    return sql(
        """
        WITH skills AS (
            SELECT role, skill.facet, skill.skill_id, count(skill) AS n,
                   count_if(NOT get(skills, place - 1).facet <=> skill.facet) AS n_opening_facet,
                   count_if(coalesce(place, 0) = 0) AS n_opening_posting
            FROM $refined LATERAL VIEW OUTER posexplode(skills) AS place, skill
            GROUP BY ALL
        ), per_facet AS (
            SELECT role, facet, sum(n_opening_facet) AS n_postings, sum(n) AS n_demands,
                   min_by(skill_id, struct(-n, skill_id)) AS top_skill_id,
                   sum(sum(n_opening_posting)) OVER (PARTITION BY role) AS role_postings,
                   sum(sum(n)) OVER (PARTITION BY role) AS role_demands
            FROM skills GROUP BY role, facet
        )
        SELECT role, facet, facet_name, n_postings, n_postings / role_postings AS pct_of_role,
               n_demands, n_demands / role_demands AS facet_mix, top_skill_id
        FROM per_facet LEFT JOIN $facets USING (facet)
        WHERE n_demands > 0
        """,
        refined=refined,
        facets=facets,
    )


def role_vocabulary_overlap(demand: DataFrame) -> DataFrame:
    """Compute the Jaccard and cosine similarity of skill demand for each pair of roles."""
    role_pairs = listed(
        *(f"('{a}', '{b}')" for a, b in combinations(sorted(ROLE_LABELS), 2))
    )
    return sql(
        f"""
        WITH skills AS (
            SELECT map_from_entries(collect_list((role, pct_of_role))) AS shares
            FROM $demand GROUP BY skill_id
        ), compared AS (
            SELECT role_a, role_b, shares[role_a] AS a, shares[role_b] AS b
            FROM skills LATERAL VIEW inline(array({role_pairs})) AS role_a, role_b
        )
        SELECT role_a, role_b, count(a * b) AS n_shared,
               try_divide(count(a * b), count(coalesce(a, b))) AS jaccard,
               least(coalesce(sum(a * b), 0) / sqrt(sum(a * a) * sum(b * b)), 1) AS cosine
        FROM compared GROUP BY role_a, role_b HAVING count(a) > 0 AND count(b) > 0
        """,
        demand=demand,
    )
