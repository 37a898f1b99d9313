"""Lake storage: the nested ``postings`` table and two derived tables for analysts.

``normalized_postings`` is flat and ``posting_skills`` has one row per posting and skill. All three
are plain Parquet tables, partitioned by a hash ``bucket`` of ``posting_id``.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from hirelake.operators import normalize
from hirelake.schemas import LAKE_TABLES
from hirelake.storage import files
from hirelake.storage.partitioned import KeyedTables, PartitionedTables

LAYOUTS = {
    "normalized_postings": normalize.flat,
    "posting_skills": normalize.skill_rows,
}


def open_lake(
    spark: SparkSession, output_dir: str, layouts: Iterable[str] = LAYOUTS
) -> KeyedTables:
    """Open the lake under a job's output directory. The lake does not have to exist yet."""
    transforms = {name: partial(LAYOUTS[name], extras=["bucket"]) for name in layouts}
    tables = PartitionedTables(
        spark, f"{output_dir}/lake", "bucket", "postings", LAKE_TABLES, transforms
    )
    return KeyedTables("posting_id", tables)


def open_published_lake(spark: SparkSession, output_dir: str) -> KeyedTables:
    """Open the lake from a completed refresh. Raise ``NotPublishedError`` if a table is missing."""
    lake = open_lake(spark, output_dir)
    for name in LAKE_TABLES:
        if not (lake.tables.exist() and lake.tables.partitions(name)):
            message = (
                f"There is no complete lake at {lake.tables.folder}: {name} is missing"
            )
            raise files.NotPublishedError(f"{message}; refresh first.")
    return lake


def export_csv(lake: KeyedTables, layout: str) -> None:
    """Overwrite the CSV export of the ``layout`` table with its current rows."""
    files.write_csv(lake.read(layout), lake.tables.folder, f"{layout}.csv")
