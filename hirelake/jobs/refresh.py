"""Full batch refresh: rebuild the lake, the marts and the chart data from raw postings.

Every step overwrites its own tables, so rerunning an interrupted job produces one complete set.
The previous lake and marts stay readable until the new ones are complete.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import curriculum, dashboard, demand, marts, premium
from hirelake.functions.sqltext import sql
from hirelake.jobs.intake import RECORD_QUARANTINE, land_records
from hirelake.operators import normalize, validation
from hirelake.operators.dedup import latest_postings
from hirelake.operators.taxonomy import Rules
from hirelake.session import run_concurrently
from hirelake.sources.posting_files import read_postings
from hirelake.storage import files
from hirelake.storage.lake import export_csv, open_lake
from hirelake.storage.marts import DEFAULT_DATABASE, MartStore
from hirelake.storage.partitioned import KeyedTables


def refresh(
    spark: SparkSession,
    input_path: str,
    output: str,
    rules: Rules,
    syllabi: DataFrame | None = None,
    layout: str = "auto",
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rebuild all of ``output`` from JSON posting files and return the row count reconciliation."""
    lake = open_lake(spark, output)
    build_lake(
        land_records(read_postings(spark, input_path, layout), output),
        rules,
        lake,
        output,
    )
    store = MartStore(spark, output, database)
    publish(lake, store)
    write_chart_data(store, output, syllabi)
    return reconcile_row_counts(lake, store)


def build_lake(
    records: DataFrame, rules: Rules, lake: KeyedTables, output: str
) -> None:
    """Overwrite the lake with the latest valid records, enriched, and quarantine invalid ones."""
    validated = (
        records if "status" in records.columns else validation.with_status(records)
    )

    def build_postings() -> DataFrame:
        postings = latest_postings(
            validation.select_valid_records(validated, "record_id")
        )
        return normalize.nested(normalize.enrich_postings(postings, rules))

    def write_postings() -> None:
        lake.replace(
            *run_concurrently(records.sparkSession, build_postings, records.count)
        )

    def write_quarantine() -> None:
        files.write_parquet(validation.rejected(validated), output, RECORD_QUARANTINE)

    run_concurrently(records.sparkSession, write_postings, write_quarantine)


def publish(lake: KeyedTables, store: MartStore) -> None:
    """Refresh the three marts and the CSV exports from the lake."""
    run_concurrently(
        store.spark,
        partial(store.publish_from, lake.read("postings"), marts.POSTING_MART_BUILDERS),
        *(partial(export_csv, lake, layout) for layout in lake.tables.derived),
    )


def write_chart_data(
    store: MartStore, output: str, syllabi: DataFrame | None = None
) -> None:
    """Overwrite the report's chart tables. The curriculum gap table requires ``syllabi``."""
    skills = demand.top_skills_mixed(store.read("role_skill_demand"))
    charts = {
        "penetration_chart": dashboard.penetration_chart(
            store.read("role_ai_penetration")
        ),
        "premium_comparison": premium.premium_comparison(store.read("ai_premium")),
        "top_skills_mixed": skills,
    }
    if syllabi is not None:
        charts["curriculum_gap"] = curriculum.curriculum_gap(skills, syllabi)
    files.write_tables(charts, f"{output}/charts")


def reconcile_row_counts(lake: KeyedTables, store: MartStore) -> DataFrame:
    """Return the lake and mart row counts for each role. The counts should match."""
    return sql(
        """
        SELECT role, n_lake_postings, coalesce(n_lake_skills, 0) AS n_lake_skills, n_postings,
               ai_inflected_share, n_salary_known, coalesce(n_skills, 0) AS n_skills,
               coalesce(n_demands, 0) AS n_demands
        FROM (SELECT role, count(*) AS n_lake_postings FROM $postings GROUP BY role)
        LEFT JOIN (SELECT role, count(*) AS n_lake_skills FROM $skills GROUP BY role) USING (role)
        LEFT JOIN (SELECT role, sum(n_salary_known) AS n_salary_known FROM $premium GROUP BY role)
            USING (role)
        LEFT JOIN (SELECT role, count(*) AS n_skills, sum(count) AS n_demands
                   FROM $demand GROUP BY role) USING (role)
        LEFT JOIN $penetration USING (role)
        """,
        postings=lake.read("normalized_postings"),
        skills=lake.read("posting_skills"),
        penetration=store.read("role_ai_penetration"),
        premium=store.read("ai_premium"),
        demand=store.read("role_skill_demand"),
    )
