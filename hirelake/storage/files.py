"""Readers, writers and file utilities for any Hadoop-compatible filesystem."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from hirelake.session import run_concurrently

# Use RFC 4180 quoting and preserve whitespace so that strings round-trip through CSV.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


class NotPublishedError(FileNotFoundError):
    """Raised when a table is requested before the job that publishes it has finished."""


def write_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` under ``folder`` and read it back."""
    rows.write.parquet(f"{folder}/{name}", mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several Parquet tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(write_parquet, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite the UTF-8 CSV table ``name``. Empty strings become ``""``; nulls are left blank."""
    rows.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}", mode="overwrite")


def write_json(rows: DataFrame, folder: str, name: str) -> int:
    """Overwrite the JSON Lines table ``name`` and return the row count."""
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS n"))
    observed_df.write.options(**_JSON_OPTIONS).json(
        f"{folder}/{name}", mode="overwrite"
    )
    return observation.get["n"]


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT cast(NULL AS struct<{schema}>) blank) LIMIT 0"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
    names = (name for name in list_names(spark, folder) if name.startswith(prefix))
    suffixes = (name.removeprefix(prefix) for name in names)
    return sorted(
        int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdigit()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_metadata(spark: SparkSession, path: str, value: dict) -> None:
    """Atomically write a small dict to a new JSON file."""
    fs, staging_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(staging_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by ``write_metadata``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a small directory. The destination must not exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_fs_and_path(spark, src),
        *_get_fs_and_path(spark, dst),
        False,
        False,
        hadoop_conf,
    )


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or directory. The destination must not exist."""
    fs, src_path = _get_fs_and_path(spark, src)
    dst_path = _get_fs_and_path(spark, dst)[1]
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not move {src} to {dst}.")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
