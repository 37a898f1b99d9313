"""Read the posting event log in batch or streaming mode and parse its lines into typed events.

A log is either a Parquet table of (line_id, appended_at, line), whose path ends in ``.parquet``,
or JSON Lines text: a single file, a directory, or the segments written by ``append_events``.

Text lines get unique IDs that increase in log order. A segment line's ID is derived from its
segment, part file and line number, so it is stable however the log is read. Other lines are
numbered from 1 across files in path order, and are treated as older than all segments.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sqltext import listed, literal, sql
from hirelake.functions.strict_json import parse_json_object, typed
from hirelake.functions.times import iso_timestamp
from hirelake.operators import validation
from hirelake.operators.skew import broadcast_or_salted_join
from hirelake.schemas import INPUT_TABLES, POSTING_FIELDS
from hirelake.session import materialize
from hirelake.storage import files
from hirelake.storage.event_log import SEGMENT_PREFIX, segment_name

_LINE_SCHEMA = INPUT_TABLES["posting_log"]
# Parse fields as variants first so that numbers and arrays are not coerced to strings.
_EVENT_JSON_SCHEMA = f"""struct<event_time: string,
    posting: struct<{listed(*(f"{name}: variant" for name in POSTING_FIELDS))}>>"""
_NON_BLANK_PATTERN = literal(r"\P{IsWhite_Space}")
_SEGMENT_FILE_PATTERN = literal(rf"/{SEGMENT_PREFIX}(\d+)/part-(\d+)-[^/]*$")
# Line ID layout: 1 bit flags a segment line, 21 bits hold the segment, 17 the part file and 24 the
# line number. Non-segment lines store the micro-batch ID in place of the segment.
_SEGMENT_MARK = 2**62
_PER_SEGMENT = 2**41
_PER_PART = 2**24


def read_lines(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all log lines, or return an empty DataFrame if the log does not exist."""
    if not files.exists(spark, log_path):
        return files.empty_dataframe(spark, _LINE_SCHEMA)
    if _is_table(log_path):
        return spark.read.schema(_LINE_SCHEMA).parquet(log_path)
    return assign_line_ids(
        _with_file_metadata(spark.read.text(log_path, recursiveFileLookup=True))
    )


def read_segments(
    spark: SparkSession, log_path: str, segments: Collection[int]
) -> DataFrame:
    """Read the given segments, assigning the same line IDs as a full read of the log."""
    paths = [f"{log_path}/{segment_name(number)}" for number in segments]
    return (
        assign_line_ids(_with_file_metadata(spark.read.text(paths)))
        if paths
        else files.empty_dataframe(spark, _LINE_SCHEMA)
    )


def stream_lines(spark: SparkSession, log_path: str, batch_bytes: int) -> DataFrame:
    """Stream whole log files, about ``batch_bytes`` per micro-batch.

    Call ``assign_line_ids`` on each micro-batch to add line IDs.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source accepts a single file only if its path is a glob pattern.
    parent, slash, name = log_path.rstrip("/").rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}"
    if _is_table(log_path):
        return reader.schema(_LINE_SCHEMA).parquet(pattern, recursiveFileLookup=True)
    return _with_file_metadata(reader.text(pattern, recursiveFileLookup=True))


def assign_line_ids(lines: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add ``line_id`` if missing. One pass counts lines per split to avoid shuffling the text."""
    if "line_id" in lines.columns:
        return lines
    lines = lines.selectExpr("*", "monotonically_increasing_id() AS seen")
    segment, part = (
        f"try_cast(regexp_extract(file, {_SEGMENT_FILE_PATTERN}, {group}) AS long)"
        for group in (1, 2)
    )
    split_offsets = sql(
        f"""
        SELECT file, split, first_seen, n_lines, base,
               sum(n_lines) OVER (PARTITION BY base ORDER BY file, split) - n_lines AS n_before
        FROM (SELECT file, split, min(seen) AS first_seen, count(*) AS n_lines,
                     {_SEGMENT_MARK} + {segment} * {_PER_SEGMENT} + {part} * {_PER_PART} AS base
              FROM $lines GROUP BY file, split)
        """,
        lines=lines,
    )
    line_number = "n_before + seen - first_seen + 1"
    line_id = f"""CASE
        WHEN NOT coalesce(seen - first_seen BETWEEN 0 AND n_lines - 1, false)
            THEN raise_error('The log was split in another way when it was read again.')
        WHEN base IS NULL THEN {batch_id * _PER_SEGMENT} + {line_number}
        WHEN {line_number} < {_PER_PART} THEN base + ({line_number})
        ELSE raise_error('A part file of the log has too many lines.') END"""
    joined_df = broadcast_or_salted_join(
        lines, materialize(split_offsets), ["file", "split"], "seen"
    )
    return joined_df.selectExpr(f"{line_id} AS line_id", "appended_at", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into string posting fields and a validation ``status``.

    The raw ``line`` is retained only for invalid rows, to avoid duplicating the text.
    """
    # Explode a single-element array so pushed-down status filters don't parse the JSON again.
    parsed_df = lines.filter(f"line RLIKE {_NON_BLANK_PATTERN}").selectExpr(
        "*",
        f"explode(array({typed(parse_json_object('line'), _EVENT_JSON_SCHEMA)})) AS event",
    )
    field_types = listed(
        *(f"schema_of_variant(event.posting.{name})" for name in POSTING_FIELDS)
    )
    has_type_mismatch = f"exists(array({field_types}), type -> coalesce(type, 'VOID') NOT IN ('STRING', 'VOID'))"
    flattened_df = parsed_df.selectExpr(
        "* EXCEPT (event)",
        f"event.posting IS NULL OR {has_type_mismatch} AS corrupt",
        f"coalesce({iso_timestamp('event.event_time')}, appended_at) AS event_time",
        *(
            f"try_cast(event.posting.{name} AS string) AS {name}"
            for name in POSTING_FIELDS
        ),
    )
    validated_df = validation.with_status(flattened_df)
    return validated_df.selectExpr(
        "* EXCEPT (line)", "IF(status = 'valid', NULL, line) AS line"
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as typed postings, without deduplicating them."""
    return validation.select_valid_records(
        parsed_df, "line_id", "appended_at", "event_time"
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason."""
    return parsed_df.filter("status <> 'valid'").selectExpr(
        "line_id", "appended_at", "line", "status"
    )


def _is_table(log_path: str) -> bool:
    return log_path.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path, split offset and modification time to each line."""
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_modification_time AS appended_at",
        "value AS line",
    )
