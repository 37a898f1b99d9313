"""Spark session setup and helpers for checkpointing, repartitioning and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Smaller Arrow batches let Python match one batch while the JVM scores the previous one.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Text matching costs much more per byte than AQE assumes when coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session in UTC. The master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("hirelake")
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="hirelake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, job_name: str) -> str:
    """Return a path in the shared directory that is unique to this run."""
    return f"{get_shared_folder(spark)}/hirelake/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer. Larger scans are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
