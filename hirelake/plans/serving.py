"""Queries that publish the marts and serve dashboard data from them.

Publishing queries write to ``output`` (a new directory by default) and point the serving tables
in ``database`` at that location.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import dashboard, demand, marts
from hirelake.functions.roles import FOCUS_ROLE
from hirelake.jobs import merge, refresh, serve
from hirelake.operators import normalize
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path, materialize
from hirelake.storage import files
from hirelake.storage.lake import open_lake
from hirelake.storage.marts import DEFAULT_DATABASE, MartStore


def role_ai_penetration(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Publish the mart that counts postings requiring an AI-era skill per role."""
    return _publish_mart(
        folder, "role_ai_penetration", _open_mart_store(spark, output, database)
    )


def ai_premium(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Publish the mart that compares salary and skill count of AI and non-AI postings per role."""
    return _publish_mart(
        folder, "ai_premium", _open_mart_store(spark, output, database)
    )


def role_skill_demand(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Publish the mart of skill frequencies in each role's postings."""
    return _publish_mart(
        folder, "role_skill_demand", _open_mart_store(spark, output, database)
    )


def role_brief(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build the dashboard's role list with AI share and salary summary from the published marts."""
    return dashboard.role_brief(
        *_publish_headline_marts(folder, _open_mart_store(spark, output, database))
    )


def role_headlines(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build a one-sentence summary for each role from the published marts."""
    return dashboard.role_headlines(
        *_publish_headline_marts(folder, _open_mart_store(spark, output, database))
    )


def serve_dashboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build, merge and backfill the lake, then serve every panel from the published tables."""
    corpus = Corpus(spark, folder)
    output = output or make_unique_path(spark, "dashboard")
    rules = corpus.rules()
    text_dfs = [corpus.records(), corpus.log_events()]
    refresh.build_lake(
        corpus.table("raw_postings"), rules, open_lake(spark, output), output
    )
    merge.merge_log(corpus.log_lines(), rules, output)
    merge.backfill_synonyms(
        text_dfs, corpus, corpus.table("alias_cache"), output, database
    )
    return serve.union_panels(spark, output)


def penetration_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return bar chart data comparing the focus role's AI share with the other roles."""
    return dashboard.penetration_chart(
        marts.role_ai_penetration(Corpus(spark, folder).refined())
    )


def skills_for_role(
    spark: SparkSession, folder: str, role: str = FOCUS_ROLE
) -> DataFrame:
    """Return one role's full skill demand from the published mart and export it as JSON."""
    skills = demand.skills_for_role(role_skill_demand(spark, folder), role)
    files.write_json(skills, make_unique_path(spark, "skills"), "skills.json")
    return skills


def showcase_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return six example postings per role, formatted for the dashboard."""
    postings = normalize.flat(Corpus(spark, folder).refined())
    return dashboard.showcase_postings(postings).drop("monthly_point")


def _open_mart_store(
    spark: SparkSession, output: str | None, database: str
) -> MartStore:
    return MartStore(spark, output or make_unique_path(spark, "marts"), database)


def _publish_mart(folder: str, name: str, store: MartStore) -> DataFrame:
    return store.publish(
        name, marts.POSTING_MART_BUILDERS[name](Corpus(store.spark, folder).refined())
    )


def _publish_headline_marts(
    folder: str, store: MartStore
) -> tuple[DataFrame, DataFrame]:
    """Publish the penetration and premium marts in a single pass over the postings."""
    salary_counts = materialize(
        marts.salary_tally(Corpus(store.spark, folder).refined())
    )
    store.publish_from(salary_counts, marts.SALARY_COUNT_MART_BUILDERS)
    return store.read("role_ai_penetration"), store.read("ai_premium")
