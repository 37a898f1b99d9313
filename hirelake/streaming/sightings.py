"""Streaming jobs that deduplicate and count posting sightings, including late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.sqltext import sql
from hirelake.functions.times import utc_date, utc_midnight, utc_month
from hirelake.operators.normalize import enrich_postings
from hirelake.operators.taxonomy import Rules
from hirelake.storage import files
from hirelake.streaming.runner import LogStream
from hirelake.streaming.tables import BatchTable, Ledger

_SIGHTING_KEYS = ("posting_id", "event_time", "role", "ai_inflected")
_SIGHTING_SCHEMA = (
    "posting_id string, event_time timestamp, role string, ai_inflected boolean"
)
_DAY_COUNTS_SCHEMA = "day date, role string, n_sightings bigint, n_ai_inflected bigint"
_DAILY_TABLE = "daily_role_sightings"
_DAILY_SCHEMA = """window_start timestamp, role string, window_end timestamp, n_sightings bigint,
    n_ai_inflected bigint, ai_inflected_share double"""


def first_sightings(output_dir: str) -> Ledger:
    """Return the output table of ``dedup_sightings``."""
    schema = "posting_id string, seen_date date, source string, line_id bigint"
    return Ledger(f"{output_dir}/first_sightings", schema, ("posting_id", "seen_date"))


def dedup_sightings(stream: LogStream) -> StreamingQuery:
    """Deduplicate sightings by posting and UTC date. The output is append-only."""

    def append_batch(events: DataFrame, batch_id: int) -> None:
        sightings = sql(
            f"""
            SELECT posting_id, {utc_date("event_time")} AS seen_date, source,
                   min(line_id) AS line_id, {utc_month("event_time")} AS month
            FROM $events GROUP BY ALL
            """,
            events=events,
        )
        first_sightings(stream.output).append_unseen(sightings, batch_id)

    return stream.start(append_batch)


def daily_role_sightings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``count_daily_sightings``."""
    return files.read_if_present(spark, f"{output_dir}/{_DAILY_TABLE}", _DAILY_SCHEMA)


def count_daily_sightings(stream: LogStream, rules: Rules) -> StreamingQuery:
    """Compute distinct sighting counts and their AI share by role and UTC event date."""
    dedup_table = Ledger(
        f"{stream.output}/role_sightings", _SIGHTING_SCHEMA, _SIGHTING_KEYS
    )
    totals = BatchTable(f"{stream.output}/daily_totals", _DAY_COUNTS_SCHEMA)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        month = f"{utc_month('event_time')} AS month"
        sightings = (
            enrich_postings(events, rules).selectExpr(*_SIGHTING_KEYS, month).distinct()
        )
        delta = sql(
            f"""
            SELECT {utc_date("event_time")} AS day, role, count(*) AS n_sightings,
                   count_if(ai_inflected) AS n_ai_inflected
            FROM $unseen GROUP BY ALL
            """,
            unseen=dedup_table.append_unseen(sightings, batch_id),
        )
        daily = totals.add_to_totals(
            delta, ["n_sightings", "n_ai_inflected"], batch_id
        ).selectExpr(
            f"{utc_midnight('day')} AS window_start",
            "role",
            f"{utc_midnight('day + 1')} AS window_end",
            "n_sightings",
            "n_ai_inflected",
            "n_ai_inflected / n_sightings AS ai_inflected_share",
        )
        files.write_parquet(daily, stream.output, _DAILY_TABLE)

    return stream.start(process_batch)
