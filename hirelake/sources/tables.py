"""Read input tables stored as ``NAME.parquet`` (a file or directory) under a common root."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.schemas import INPUT_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{folder}/{name}.parquet")
