"""Normalize raw postings into the canonical model and project it for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirelake.functions.roles import in_cluster
from hirelake.functions.salary import parse_salary
from hirelake.functions.seniority import seniority_years
from hirelake.functions.sqltext import pushdown_barrier
from hirelake.operators.classification import scores, best_role_expr
from hirelake.operators.matching import with_skills
from hirelake.operators.taxonomy import Rules

SKILL_IDS = "array_join(skills.skill_id, ',') AS skill_ids"
FACETS_PRESENT = (
    "array_join(cast(facets_present AS array<string>), ',') AS facets_present"
)
# Identifies the source text of a stored posting so that it can be reprocessed.
TEXT_HASH = "xxhash64(title, jd_text) AS text_hash"


def enrich_postings(postings: DataFrame, rules: Rules) -> DataFrame:
    """Add skills, role, salary and seniority to valid postings.

    Each output row depends only on its input row and the rules, so no shuffle is needed.
    """
    return with_role(postings, rules).selectExpr(
        "*",
        f"{pushdown_barrier(parse_salary('salary_raw'))} AS salary",
        f"{seniority_years('seniority_raw')} AS seniority_years",
        TEXT_HASH,
    )


def with_role(postings: DataFrame, rules: Rules) -> DataFrame:
    """Add all rule-dependent columns: the matched skills and the role inferred from them."""
    role_expr = pushdown_barrier(best_role_expr(rules, scores(rules)))
    return with_skills(postings, rules).selectExpr("*", f"{role_expr} AS role")


def nested(refined: DataFrame, *extras: str) -> DataFrame:
    """Select ``extras`` followed by the canonical columns, omitting the long text fields."""
    return refined.selectExpr(
        *extras,
        "posting_id",
        "source",
        "title",
        "company",
        "posted_date",
        "fetched_at",
        "role",
        f"{in_cluster('role')} AS in_cluster",
        "skills",
        "facets_present",
        "ai_inflected",
        "salary",
        "seniority_years",
        "text_hash",
    )


def flat(refined: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Flatten each posting to scalar columns. The three delimited lists have one item per skill."""
    return refined.selectExpr(
        "posting_id",
        "source",
        "title",
        "company",
        "role",
        "ai_inflected",
        "seniority_years",
        "posted_date",
        SKILL_IDS,
        "array_join(skills.name, ', ') AS skill_names",
        "array_join(cast(skills.facet AS array<string>), ',') AS facets_present",
        "salary.salary_known",
        "salary.salary_period",
        "salary.monthly_min",
        "salary.monthly_max",
        "salary.monthly_point",
        *extras,
    )


def skill_rows(refined: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Explode ``skills`` into one row per posting and skill."""
    exploded_df = refined.selectExpr("posting_id", "role", "inline(skills)", *extras)
    return exploded_df.select(
        "posting_id", "skill_id", "role", "name", "facet", "ai_era", *extras
    )
