"""Import manually maintained job URL lists, used as a fallback when a run cannot search."""

from pyspark.sql import SparkSession

from hirelake.functions.sqltext import sql
from hirelake.functions.text import split_lines
from hirelake.schemas import INPUT_TABLES
from hirelake.storage import files


def import_url_list(spark: SparkSession, path: str, run_id: int, folder: str) -> None:
    """Append a file's lines to ``url_lists`` in order, unless the run already has a list."""
    table_path = f"{folder}/url_lists.parquet"
    lines = sql(
        f"""
        SELECT (SELECT coalesce(max(line_id), 0) + 1 FROM $stored) + place AS line_id,
               {run_id:d}L AS run_id, line
        FROM $text LATERAL VIEW posexplode({split_lines("value")}) AS place, line
        WHERE NOT EXISTS (SELECT 1 FROM $stored WHERE run_id = {run_id:d})
        """,
        text=spark.read.text(path, wholetext=True),
        stored=files.read_if_present(spark, table_path, INPUT_TABLES["url_lists"]),
    )
    lines.write.parquet(table_path, mode="append")
