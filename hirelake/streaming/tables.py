"""Tables that a stream writes one micro-batch at a time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sqltext import listed, sql
from hirelake.session import materialize
from hirelake.storage import files


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID. Replaying a batch overwrites its partition."""

    path: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        return files.read_if_present(spark, self.path, f"{self.schema}, batch bigint")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a single batch's partition."""
        return files.read_if_present(
            spark, f"{self.path}/batch={batch_id}", self.schema
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and return the rows read back from storage."""
        df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
        return self.read_batch(df.sparkSession, batch_id)

    def write_once(
        self, spark: SparkSession, compute: Callable[[], DataFrame], batch_id: int
    ) -> DataFrame:
        """Compute and write the batch unless it is marked complete, then return its stored rows."""
        marker_path = f"{self.path}/batch={batch_id}/_COMPLETE"
        if not files.exists(spark, marker_path):
            self.write(compute(), batch_id)
            files.touch(spark, marker_path)
        return self.read_batch(spark, batch_id)

    def expect_next(self, spark: SparkSession, batch_id: int) -> None:
        """Raise if the batch is out of sequence, which indicates a lost checkpoint or output."""
        has_gap = batch_id > 0 and not files.exists(
            spark, f"{self.path}/batch={batch_id - 1}"
        )
        if has_gap or files.exists(spark, f"{self.path}/batch={batch_id + 1}"):
            raise RuntimeError(f"{self.path} belongs to a stream with other progress.")

    def add_to_totals(
        self, delta: DataFrame, sum_cols: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Add ``delta`` to the previous batch's totals, then write and return the result.

        Columns not in ``sum_cols`` are grouping keys. Groups are dropped when the first of
        ``sum_cols`` sums to zero.
        """
        previous_totals = self.read_batch(delta.sparkSession, batch_id - 1)
        totals = sql(
            f"""
            SELECT * EXCEPT ({listed(*sum_cols)}), {listed(*(f"sum({c}) AS {c}" for c in sum_cols))}
            FROM $rows GROUP BY ALL
            """,
            rows=previous_totals.unionByName(delta),
        )
        return self.write(totals.filter(f"{sum_cols[0]} <> 0"), batch_id)


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table deduplicated on ``keys``.

    Rows are partitioned as ``month=M/batch=N``, where ``month`` is derived from the keys. A batch
    therefore lists and scans only the months it affects, however long the stream has been running.
    """

    path: str
    schema: str
    keys: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the ``month`` and ``batch`` partition columns."""
        return files.read_if_present(spark, self.path, self._stored_schema)

    def append_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows with new keys. ``df`` must already be unique on ``keys``."""
        spark, df = df.sparkSession, materialize(df)
        if month_paths := self._stored_months_of(df):
            reader = spark.read.schema(self._stored_schema).option(
                "basePath", self.path
            )
            existing_df = reader.parquet(*month_paths).filter(f"batch < {batch_id}")
            df = materialize(df.join(existing_df, list(self.keys), "anti"))
        writer = (
            df.selectExpr("*", f"{batch_id} AS batch").hint("rebalance", "month").write
        )
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=["month", "batch"])
        return df

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, month date, batch bigint"

    def _stored_months_of(self, df: DataFrame) -> list[str]:
        stored = set(files.list_names(df.sparkSession, self.path))
        affected = (
            df.selectExpr("concat('month=', month)").distinct().collect()
            if stored
            else []
        )
        return [
            f"{self.path}/{partition}"
            for (partition,) in affected
            if partition in stored
        ]
