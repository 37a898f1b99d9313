"""Co-occurrence analysis and frequent itemset mining for AI-era and foundational skills."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hirelake.functions.sqltext import sql
from hirelake.operators.skew import salted_join
from hirelake.session import materialize

# Maximum number of frequent itemsets to broadcast per level. Larger levels use a shuffle join.
MAX_BROADCAST_SETS = 200_000

_AI_SKILLS = "filter(skills, skill -> skill.ai_era).skill_id"
_BASE_SKILLS = "filter(skills, skill -> NOT skill.ai_era).skill_id"


def skill_cooccurrence(refined: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each (AI-era, foundational) skill pair by role.

    Pairs are generated within each posting and partially aggregated before the shuffle. A null on
    either side acts as a wildcard, so per-skill and per-role totals are computed in the same pass.
    """
    return sql(
        f"""
        WITH counts AS (
            SELECT role, ai_skill_id, base_skill_id, count(*) AS n_both
            FROM (SELECT role, {_AI_SKILLS} AS ai_skills, {_BASE_SKILLS} AS base_skills
                  FROM $refined)
            LATERAL VIEW explode(array_append(ai_skills, NULL)) AS ai_skill_id
            LATERAL VIEW explode(array_append(base_skills, NULL)) AS base_skill_id
            GROUP BY ALL
        ), totals AS (
            SELECT *, max(n_both) OVER (PARTITION BY role) AS n_role FROM counts
        ), margins AS (
            SELECT *, max(n_both) OVER (PARTITION BY role, ai_skill_id) AS n_ai,
                      max(n_both) OVER (PARTITION BY role, base_skill_id) AS n_base
            FROM totals
        )
        SELECT role, ai_skill_id, base_skill_id, n_both, n_ai, n_base,
               n_both / n_role AS support, n_both / n_ai AS confidence,
               double(n_both) * n_role / (double(n_ai) * n_base) AS lift
        FROM margins WHERE ai_skill_id IS NOT NULL AND base_skill_id IS NOT NULL
        """,
        refined=refined,
    )


def skill_bundles(
    refined: DataFrame,
    max_size: int = 5,
    min_postings: int = 5,
    min_support_pct: int = 2,
) -> DataFrame:
    """Find each role's frequent itemsets that contain both AI-era and foundational skills.

    Uses Apriori: each pass extends only the frequent itemsets, by one skill. AI-era skills are
    ordered first and every candidate starts with one, so foundational-only sets are never counted.
    """
    baskets = materialize(
        sql(
            f"""
            SELECT role, {_AI_SKILLS} AS ai_skills, {_BASE_SKILLS} AS base_skills, count(*) AS n
            FROM $refined GROUP BY ALL
            """,
            refined=refined,
        )
    )
    role_totals = sql(
        "SELECT role, sum(n) AS n_role FROM $baskets GROUP BY role", baskets=baskets
    )
    # Safe to broadcast: there are at most eight roles.
    role_totals = broadcast(materialize(role_totals))
    candidates = sql(
        """
        SELECT role, n, array(skill) AS bundle, place, size(ai_skills) AS n_ai,
               concat(ai_skills, base_skills) AS items
        FROM $baskets LATERAL VIEW posexplode(ai_skills) AS place, skill
        """,
        baskets=baskets,
    )
    levels = []
    for size in range(2, max_size + 1):
        if levels:
            candidates = _filter_frequent_itemsets(candidates, levels[-1])
        candidates = sql(
            """
            SELECT role, n, array_append(bundle, skill) AS bundle, place + step + 1 AS place,
                   n_ai, items
            FROM $growing
            LATERAL VIEW posexplode(slice(items, place + 2, size(items))) AS step, skill
            """,
            growing=candidates,
        )
        frequent_sets = sql(
            f"""
            SELECT role, bundle, mixed, {size} AS bundle_size, n_postings,
                   n_postings / n_role AS support
            FROM (SELECT role, bundle, place >= n_ai AS mixed, sum(n) AS n_postings
                  FROM $growing GROUP BY ALL)
            JOIN $totals USING (role)
            WHERE n_postings >= {min_postings:d} AND n_postings * 100 >= n_role * {min_support_pct:d}
            """,
            growing=candidates,
            totals=role_totals,
        )
        levels.append(materialize(frequent_sets))
    return (
        reduce(DataFrame.union, levels)
        .filter("mixed")
        .selectExpr(
            "role",
            "array_join(sort_array(bundle), ',') AS skill_ids",
            "bundle_size",
            "n_postings",
            "support",
        )
    )


def _filter_frequent_itemsets(
    growing: DataFrame, frequent_sets: DataFrame
) -> DataFrame:
    join_keys = ["role", "bundle"]
    if frequent_sets.count() <= MAX_BROADCAST_SETS:
        return growing.join(broadcast(frequent_sets), join_keys, "semi")
    return salted_join(
        materialize(growing),
        frequent_sets.select(join_keys),
        join_keys,
        "items",
        "semi",
    )
