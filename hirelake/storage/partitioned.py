"""Plain partitioned Parquet tables that are updated together by overwriting whole partitions.

Any Parquet reader sees exactly the current rows. Changes are first staged in ``_pending``, so a
failure during staging leaves the tables untouched. They are then applied to each table with dynamic
partition overwrite. If that step is interrupted, the next writer replays it before its own write.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64

from hirelake.functions.sqltext import listed
from hirelake.operators.skew import broadcast_or_salted_join, can_broadcast
from hirelake.session import run_concurrently
from hirelake.storage import files

BUCKET_ROWS_SETTING = "spark.hirelake.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 8

_CREATED = "_CREATED"
_READY = "_pending/_READY"
_APPLIED = "_pending/_APPLIED"
_BUCKET_MARKER_PREFIX = "_BUCKETS-"


@dataclass(frozen=True)
class PartitionedTables:
    """A main table and its derived tables, all partitioned by the integer ``column``.

    Attributes:
        main: the name of the table that callers write to.
        schemas: the schema of each table by name, excluding ``column``.
        derived: the transform that builds each derived table, including ``column``, from ``main``.
    """

    spark: SparkSession
    folder: str
    column: str
    main: str
    schemas: Mapping[str, str]
    derived: Mapping[str, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    def exist(self) -> bool:
        """Return whether the initial write has completed."""
        return files.exists(self.spark, f"{self.folder}/{_CREATED}")

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table. If ``partitions`` is given, only their files are listed and scanned."""
        schema = f"{self.schemas[name]}, {self.column} bigint"
        base_path = f"{self.folder}/{name}"
        if partitions is None:
            paths = [base_path]
        else:
            paths = [
                self._path(name, partition)
                for partition in self.partitions(name) & {*partitions}
            ]
        if not (paths and self.exist()):
            return files.empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def partitions(self, name: str) -> set[int]:
        """Return the partition values that have a directory in the table."""
        return set(
            files.list_entry_numbers(
                self.spark, f"{self.folder}/{name}", f"{self.column}="
            )
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        markers: Collection[str] = (),
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Every row must belong to one of those partitions.

        ``markers`` names empty marker files to create in ``folder`` as part of the commit.
        """
        self.finish_pending()
        manifest = {"partitions": sorted(partitions), "marks": [*markers, _CREATED]}
        if self.exist():
            rows.write.parquet(f"{self.folder}/_pending", mode="overwrite")
            files.write_metadata(self.spark, f"{self.folder}/{_READY}", manifest)
            self.finish_pending()
            return

        # The tables have no readers yet, so the initial write can skip staging.
        self._write(self.main, rows, partitions, "static")
        schema = f"{self.schemas[self.main]}, {self.column} bigint"
        main_df = files.read_if_present(
            self.spark, f"{self.folder}/{self.main}", schema
        )
        self._apply(self.derived, main_df, manifest, "static")

    def finish_pending(self) -> None:
        """Apply any fully staged change that has not yet been written to every table."""
        ready_path = f"{self.folder}/{_READY}"
        applied_path = f"{self.folder}/{_APPLIED}"
        if files.exists(self.spark, ready_path):
            staged_df = self.spark.read.parquet(f"{self.folder}/_pending/*.parquet")
            transforms = {self.main: lambda df: df, **self.derived}
            self._apply(
                transforms,
                staged_df,
                files.read_metadata(self.spark, ready_path),
                "dynamic",
            )
            files.rename(self.spark, ready_path, applied_path)

    def _apply(
        self,
        transforms: Mapping[str, Callable],
        rows: DataFrame,
        manifest: dict,
        mode: str,
    ) -> None:
        def write_table(name: str) -> None:
            self._write(name, transforms[name](rows), manifest["partitions"], mode)

        run_concurrently(
            self.spark, *(partial(write_table, name) for name in transforms)
        )
        for marker in manifest["marks"]:
            files.touch(self.spark, f"{self.folder}/{marker}")

    def _write(
        self, name: str, rows: DataFrame, partitions: Collection[int], mode: str
    ) -> None:
        observation = Observation()
        writer = rows.observe(
            observation, collect_set(self.column).alias("partitions")
        ).write
        writer.option("partitionOverwriteMode", mode)
        writer.parquet(
            f"{self.folder}/{name}", mode="overwrite", partitionBy=self.column
        )

        # Dynamic overwrite skips partitions with no new rows, and an empty table gets no schema.
        # Writing an empty Parquet file handles both cases.
        table_partitions = self.partitions(name) or set(sorted(partitions)[:1])
        for partition in table_partitions & set(partitions) - set(
            observation.get["partitions"]
        ):
            empty_df = files.empty_dataframe(self.spark, self.schemas[name])
            empty_df.write.parquet(self._path(name, partition), mode="overwrite")

    def _path(self, name: str, partition: int) -> str:
        return f"{self.folder}/{name}/{self.column}={partition}"


@dataclass(frozen=True)
class KeyedTables:
    """Tables hash-partitioned into buckets by a ``key`` that is unique in the main table.

    An upsert rewrites only the buckets containing its keys. The bucket count doubles when buckets
    outgrow ``spark.hirelake.bucketRows``, so the upsert cost per key does not grow with the table.
    """

    key: str
    tables: PartitionedTables

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, without the partition column."""
        return self.tables.read(name).drop(self.tables.column)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up materialized ``keys`` in the main table. Small key sets avoid a shuffle."""
        if not self.tables.exist():
            return self.read(self.tables.main)
        existing_df = self.tables.read(
            self.tables.main, self._buckets_of(keys, self._n_buckets())
        )
        return existing_df.join(self._key_list(keys), self.key, "semi").drop(
            self.tables.column
        )

    def replace(self, rows: DataFrame, estimated_rows: int = 0) -> None:
        """Overwrite all data with ``rows``, sizing buckets by the upper bound ``estimated_rows``."""
        n_buckets = self._n_buckets()
        while estimated_rows > n_buckets * self._bucket_rows():
            n_buckets *= 2
        markers = [f"{_BUCKET_MARKER_PREFIX}{n_buckets}"]
        self.tables.overwrite(
            self._in_buckets(rows, n_buckets), range(n_buckets), markers
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert the materialized ``rows``, replacing any existing rows with the same keys."""
        self.replace_keys(rows, rows, rows.count())

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, estimated_rows: int
    ) -> None:
        """Replace all existing rows for the materialized ``keys`` with ``rows``.

        Keys absent from ``rows`` are deleted. ``estimated_rows`` is an upper bound on the number of
        incoming rows.
        """
        n_buckets = self._n_buckets()
        main_table = self.tables.main
        if not self.tables.exist():
            self.replace(rows, estimated_rows)
        elif buckets := self._buckets_of(keys, n_buckets):
            affected_df = self.tables.read(main_table, buckets)
            rows_per_bucket = (affected_df.count() + estimated_rows) // len(buckets)
            if rows_per_bucket > 2 * self._bucket_rows():
                unchanged_df = self._without(self.read(main_table), keys)
                self.replace(
                    rows.unionByName(unchanged_df), rows_per_bucket * n_buckets
                )
            else:
                unchanged_df = self._without(affected_df, keys)
                self.tables.overwrite(
                    self._in_buckets(rows, n_buckets).unionByName(unchanged_df), buckets
                )

    def _without(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(self._key_list(keys), self.key, "anti")

    def _n_buckets(self) -> int:
        """Complete any interrupted write, then return the bucket count."""
        self.tables.finish_pending()
        return self._marked_buckets()

    def _marked_buckets(self) -> int:
        bucket_counts = files.list_entry_numbers(
            self.tables.spark, self.tables.folder, _BUCKET_MARKER_PREFIX
        )
        return max(bucket_counts, default=MIN_BUCKETS)

    def _bucket_rows(self) -> int:
        return int(
            self.tables.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(n_buckets)).alias(self.tables.column)

    def _in_buckets(self, rows: DataFrame, n_buckets: int) -> DataFrame:
        return rows.select("*", self._bucket(n_buckets)).hint(
            "rebalance", self.tables.column
        )

    def _buckets_of(self, keys: DataFrame, n_buckets: int) -> list[int]:
        return keys.agg(collect_set(self._bucket(n_buckets))).first()[0]

    def _key_list(self, rows: DataFrame) -> DataFrame:
        keys = rows.select(self.key)
        return broadcast(keys) if can_broadcast(keys) else keys


class GroupedTables(KeyedTables):
    """Keyed tables whose bigint ``key`` does not have to be unique in the main table.

    Directory and file counts scale with the row count, regardless of how small the groups are.
    """

    def read(self, name: str, keys: Collection[int] | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtering to ``keys`` with partition pruning."""
        if keys is None:
            return super().read(name)
        keys_df = self.tables.spark.createDataFrame(zip(keys), f"{self.key} bigint")
        pruned_df = self.tables.read(
            name, self._buckets_of(keys_df, self._marked_buckets())
        )
        return pruned_df.filter(col(self.key).isin(*keys)).drop(self.tables.column)

    def _without(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        row_struct = f"struct({listed(*df.columns)})"
        return broadcast_or_salted_join(
            df, keys.select(self.key), [self.key], row_struct, "anti"
        )
