"""Publish each mart as Parquet, as sorted CSV and as a table in the Spark catalog.

Each publish creates an immutable directory, ``_versions/NAME/version-N``. ``MartStore.read`` and
the catalog table switch to it only once it is complete, so their readers never see a missing or
partially written mart. ``NAME`` and ``NAME.csv`` are copies for other tools, swapped in by rename.
"""

import threading
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.roles import report_order
from hirelake.functions.sqltext import literal, sql
from hirelake.schemas import MARTS
from hirelake.session import run_concurrently
from hirelake.storage import files

DEFAULT_DATABASE = "hirelake"

_CATALOG_LOCK = threading.Lock()
# Sort order within a role for each mart's CSV export.
_ROW_ORDER = {
    "role_ai_penetration": "role",
    "ai_premium": "`group`",
    "role_skill_demand": "count DESC, name, skill_id",
}


class MartStore:
    """Versioned marts under a job's output directory, with serving tables in ``database``."""

    def __init__(
        self, spark: SparkSession, output: str, database: str = DEFAULT_DATABASE
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, f"{output}/marts")
        self.database = database

    def publish(self, name: str, mart_df: DataFrame) -> DataFrame:
        """Publish a new version of a mart and read it back.

        A mart has at most one row per role and skill, so it is written as a single file.
        """
        staging_dir = f"{self.folder}/_versions/{name}/draft"
        staged_df = files.write_parquet(mart_df.repartition(1), staging_dir, "table")
        sort_order = f"{report_order('role')}, {_ROW_ORDER[name]}"
        sorted_df = sql(
            f"SELECT * FROM $mart SORT BY {sort_order}", mart=staged_df.coalesce(1)
        )
        files.write_csv(sorted_df, staging_dir, f"{name}.csv")

        version_dir = self._version(name, self._latest(name) + 1)
        files.rename(self.spark, staging_dir, version_dir)
        self._serve(name, f"{version_dir}/table")
        files.copy(self.spark, f"{version_dir}/table", f"{version_dir}/{name}")
        for entry in (name, f"{name}.csv"):
            if files.exists(self.spark, f"{self.folder}/{entry}"):
                files.rename(
                    self.spark,
                    f"{self.folder}/{entry}",
                    f"{version_dir}/previous-{entry}",
                )
            files.rename(self.spark, f"{version_dir}/{entry}", f"{self.folder}/{entry}")
        return self.read(name)

    def publish_from(
        self,
        source_df: DataFrame,
        builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Build and publish several marts concurrently from the same materialized DataFrame."""

        def build_and_publish(name: str) -> None:
            self.publish(name, builders[name](source_df))

        run_concurrently(
            self.spark, *(partial(build_and_publish, name) for name in builders)
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a mart. Raise ``NotPublishedError`` if there is none."""
        if not (version := self._latest(name)):
            message = f"The mart {name} is missing at {self.folder}"
            raise files.NotPublishedError(f"{message}; refresh first.")
        return self.spark.read.schema(MARTS[name]).parquet(
            f"{self._version(name, version)}/table"
        )

    def _latest(self, name: str) -> int:
        versions = files.list_entry_numbers(
            self.spark, f"{self.folder}/_versions/{name}", "version-"
        )
        return max(versions, default=0)

    def _version(self, name: str, version: int) -> str:
        return f"{self.folder}/_versions/{name}/version-{version}"

    def _serve(self, name: str, path: str) -> None:
        """Point the serving table at ``path`` without dropping the table."""
        table = f"`{self.database}`.{name}"
        database_location = literal(f"{self.folder}/_catalog")
        location = f"LOCATION {literal(path)}"
        with _CATALOG_LOCK:
            for statement in (
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {database_location}",
                f"CREATE TABLE IF NOT EXISTS {table} ({MARTS[name]}) USING parquet {location}",
                f"ALTER TABLE {table} SET {location}",
            ):
                self.spark.sql(statement)
