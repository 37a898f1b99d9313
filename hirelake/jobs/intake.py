"""Validate incoming records and log lines, keeping valid postings and quarantining the rest."""

from functools import partial

from pyspark.sql import DataFrame

from hirelake.operators import validation
from hirelake.schemas import POSTING_FIELDS
from hirelake.session import materialize, spread, run_concurrently
from hirelake.sources import event_log
from hirelake.storage import event_log as log_writer
from hirelake.storage import files

RECORD_QUARANTINE = "quarantine/records"
LINE_QUARANTINE = "quarantine/lines"


def land_records(records: DataFrame, output: str) -> DataFrame:
    """Parse and validate records once, writing to ``raw_records`` partitioned by ``status``."""
    validated = validation.with_status(records)
    path = f"{output}/raw_records"
    writer = validated.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="status")
    return records.sparkSession.read.schema(validated.schema).parquet(path)


def validate_records(records: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return valid records (cast, with defaults) and invalid records (unchanged)."""
    validated = validation.with_status(records)
    n_defaulted_expr = f"{validation.missing_text_count_expr()} AS n_defaulted"
    tables = {
        "valid_records": validation.select_valid_records(
            validated, "record_id", n_defaulted_expr
        ),
        RECORD_QUARANTINE: validation.rejected(validated),
    }
    valid, invalid = files.write_tables(tables, output).values()
    return valid, invalid


def replay_log(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write a log's valid events to ``postings.json`` as input for the refresh job.

    Returns the events and the quarantined lines.
    """
    events, invalid_lines = split_log(lines, output)
    records = events.selectExpr("line_id AS record_id", *POSTING_FIELDS)
    files.write_json(records, output, "postings.json")
    return events, invalid_lines


def split_log(
    lines: DataFrame, output: str, quarantine_table: str = LINE_QUARANTINE
) -> tuple[DataFrame, DataFrame]:
    """Parse a log once and quarantine invalid lines. Returns the valid events and invalid lines."""
    parsed = materialize(event_log.parse_lines(spread(lines)))
    invalid_lines = files.write_parquet(
        event_log.select_invalid_lines(parsed), output, quarantine_table
    )
    return event_log.select_valid_events(parsed), invalid_lines


def log_postings(records: DataFrame, log_path: str, snapshot_path: str) -> int:
    """Append valid records to the log, write them as the snapshot, and return their count."""
    postings = validation.select_valid_records(validation.with_status(records))
    n_appended, _ = run_concurrently(
        records.sparkSession,
        partial(log_writer.append_events, postings, log_path),
        partial(log_writer.write_snapshot, postings, snapshot_path),
    )
    return n_appended
