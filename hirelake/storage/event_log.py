"""Write the append-only posting event log and the snapshot of the latest collection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sqltext import listed
from hirelake.schemas import POSTING_FIELDS
from hirelake.storage import files

logger = logging.getLogger(__name__)

SEGMENT_PREFIX = "segment-"
# One receipt per collected run, source and selection (keywords and limit).
RECEIPT_SCHEMA = "run_id bigint, source string, selection string, n_postings bigint"


def segments(spark: SparkSession, log: str) -> list[int]:
    """List the log's segment numbers in write order. Each append creates one segment."""
    return files.list_entry_numbers(spark, log, SEGMENT_PREFIX)


def next_segment_number(spark: SparkSession, log: str) -> int:
    """Return the segment number for the next append."""
    return max(segments(spark, log), default=0) + 1


def segment_name(number: int) -> str:
    """Return the directory name for a segment."""
    return f"{SEGMENT_PREFIX}{number:07d}"


def append_events(
    postings: DataFrame, log: str, receipts: DataFrame | None = None
) -> int:
    """Append one ``posting_seen`` event per valid posting, in order, and return the event count.

    The events and the ``receipts`` for their runs are staged in a hidden directory, then committed
    to the log with a single rename. Existing segments are never modified.
    """
    spark = postings.sparkSession
    events = postings.selectExpr(
        "'posting_seen' AS event_type",
        "current_timestamp() AS event_time",
        f"struct({listed(*POSTING_FIELDS)}) AS posting",
    )
    segment = segment_name(next_segment_number(spark, log))
    n_events = files.write_json(events, log, f"_{segment}")
    if receipts is not None:
        receipts.write.parquet(f"{log}/_{segment}/_receipts")
    files.rename(spark, f"{log}/_{segment}", f"{log}/{segment}")
    logger.info("Appended %d events to %s", n_events, log)
    return n_events


def read_receipts(spark: SparkSession, log: str) -> DataFrame | None:
    """Return the receipts of collection runs already in the log, or None if there are none."""
    pattern = f"{log}/{SEGMENT_PREFIX}*/_receipts/*.parquet"
    return (
        spark.read.schema(RECEIPT_SCHEMA).parquet(pattern)
        if files.glob_exists(spark, pattern)
        else None
    )


def write_snapshot(postings: DataFrame, folder: str) -> int:
    """Overwrite ``postings.json`` in the snapshot directory and return the posting count."""
    return files.write_json(
        postings.selectExpr(*POSTING_FIELDS), folder, "postings.json"
    )
