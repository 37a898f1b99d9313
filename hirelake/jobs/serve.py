"""Serve the dashboard from published tables, without reading raw postings, logs or descriptions."""

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.analytics import dashboard, demand, market
from hirelake.storage.lake import open_published_lake
from hirelake.storage.marts import MartStore

ALL_ROLES = "all"

_COLUMNS = {
    "item": "string",
    "place": "int",
    "n": "bigint",
    "value": "double",
    "label": "string",
}
# Source expressions for each panel, in the same order as _COLUMNS.
_PANELS = {
    "source_coverage": ("source", "NULL", "n_postings", "salary_coverage", "NULL"),
    "role_brief": (
        "role_label",
        "role_order",
        "n_postings",
        "ai_share_pct",
        "salary_text",
    ),
    "ai_premium": ("`group`", "NULL", "n_salary_known", "median_monthly_ntd", "NULL"),
    "top_skills": ("skill_id", "skill_rank", "count", "pct", "name"),
    "showcase_postings": (
        "posting_id",
        "place",
        "NULL",
        "monthly_point",
        "skills_text",
    ),
}


def load_panels(
    spark: SparkSession, output: str, role: str | None = None
) -> dict[str, DataFrame]:
    """Load each panel's table, optionally filtered by role. Source coverage is never filtered.

    Raises ``NotPublishedError`` with the table name if a table is missing under ``output``.
    """
    postings = open_published_lake(spark, output).read("normalized_postings")
    store = MartStore(spark, output)
    premium = store.read("ai_premium")

    def filter_by_role(df: DataFrame) -> DataFrame:
        return df if role is None else df.filter(col("role") == role)

    return {
        "source_coverage": market.source_coverage(postings).withColumn(
            "role", lit(ALL_ROLES)
        ),
        "role_brief": filter_by_role(
            dashboard.role_brief(store.read("role_ai_penetration"), premium)
        ),
        "ai_premium": filter_by_role(premium),
        "top_skills": demand.top_skills(
            filter_by_role(store.read("role_skill_demand"))
        ),
        "showcase_postings": dashboard.showcase_postings(filter_by_role(postings)),
    }


def union_panels(
    spark: SparkSession, output: str, role: str | None = None
) -> DataFrame:
    """Union all panels into one table with columns panel, role, item, place, n, value and label."""

    def align_schema(name: str, panel: DataFrame) -> DataFrame:
        column_specs = zip(_PANELS[name], _COLUMNS.items())
        casts = (
            f"cast({expr} AS {dtype}) AS {column}"
            for expr, (column, dtype) in column_specs
        )
        return panel.selectExpr(f"'{name}' AS panel", "role", *casts)

    return reduce(
        DataFrame.union, starmap(align_schema, load_panels(spark, output, role).items())
    )
