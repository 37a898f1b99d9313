"""Streaming jobs that append every valid event to a raw or normalized table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators import normalize
from hirelake.operators.taxonomy import Rules
from hirelake.schemas import EVENT_SCHEMA, LAKE_TABLES
from hirelake.streaming.runner import LogStream
from hirelake.streaming.tables import BatchTable

NORMALIZED_EVENT_SCHEMA = (
    f"line_id bigint, event_time timestamp, {LAKE_TABLES['postings']}"
)


def raw_events(output_dir: str) -> BatchTable:
    """Return the output table of ``land_events``."""
    return BatchTable(f"{output_dir}/raw_events", EVENT_SCHEMA)


def land_events(stream: LogStream) -> StreamingQuery:
    """Append valid events to the raw layer, typed but otherwise unmodified."""
    return stream.start(raw_events(stream.output).write)


def normalized_events(output_dir: str) -> BatchTable:
    """Return the output table of ``normalize_events``."""
    return BatchTable(f"{output_dir}/normalized_events", NORMALIZED_EVENT_SCHEMA)


def normalize_events(stream: LogStream, rules: Rules) -> StreamingQuery:
    """Normalize and append each event's posting, keeping duplicate and late events."""

    def append_batch(events: DataFrame, batch_id: int) -> None:
        df = normalize.nested(
            normalize.enrich_postings(events, rules), "line_id", "event_time"
        )
        normalized_events(stream.output).write(df, batch_id)

    return stream.start(append_batch)
