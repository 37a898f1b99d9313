"""Collection job: build the event log, snapshots and per-run marts from stored board responses."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hirelake.analytics import marts
from hirelake.collection import runs, screening
from hirelake.collection.parsing import LIMIT_PER_KEYWORD
from hirelake.collection.runs import BOARDS, StoredResponses
from hirelake.functions.sqltext import literal, sql
from hirelake.operators import normalize, validation
from hirelake.operators.skew import broadcast_or_salted_join
from hirelake.operators.taxonomy import Rules
from hirelake.schemas import LAKE_TABLES, MARTS
from hirelake.session import materialize, spread, run_concurrently
from hirelake.sources.posting_files import read_postings
from hirelake.storage import event_log, files
from hirelake.storage.partitioned import GroupedTables, PartitionedTables

_BOARD_RUN_KEYS = ["run_id", "source"]


class CollectionResult(NamedTuple):
    """Newly collected postings and the row counts written to the event log and the snapshot."""

    postings: DataFrame
    n_appended: int
    n_snapshot: int


def collect(
    stored: StoredResponses,
    output: str,
    log: str,
    snapshot: str,
    sources: Collection[str] = BOARDS,
    limit: int = LIMIT_PER_KEYWORD,
    keywords: Sequence[str] | None = None,
) -> CollectionResult:
    """Append unprocessed runs of ``sources`` to the event log and snapshot the latest run.

    ``keywords`` filters and reorders the stored searches. Appends are idempotent: the log holds a
    receipt for each run and board collected with a given keyword list and limit. Of the runs with
    a receipt, only the latest is parsed again, for the snapshot. A run should therefore be fully
    stored before it is collected.
    """
    spark = stored.url_lists.sparkSession
    stored = stored if keywords is None else stored.with_keywords(keywords)
    selection = literal(json.dumps({"keywords": keywords, "limit": limit}))
    pending_runs, new_responses, responses_to_parse = (
        stored.board_runs(sources),
        stored,
        stored,
    )
    if (logged_runs := event_log.read_receipts(spark, log)) is not None:
        logged_runs = logged_runs.filter(f"selection = {selection}").join(
            pending_runs, _BOARD_RUN_KEYS, "semi"
        )
        pending_runs = materialize(
            pending_runs.join(logged_runs, _BOARD_RUN_KEYS, "anti")
        )
        latest_logged_run = _filter_latest_run(
            logged_runs.filter("n_postings > 0")
        ).select(_BOARD_RUN_KEYS)
        new_responses = stored.of_runs(pending_runs)
        responses_to_parse = stored.of_runs(pending_runs.union(latest_logged_run))

    partition_suffix = f"/segment={event_log.next_segment_number(spark, log)}"
    entries, _ = run_concurrently(
        spark,
        partial(runs.collect_entries, responses_to_parse, sources, limit),
        partial(set_aside_responses, new_responses.by_kind(), output, partition_suffix),
    )
    latest_postings = _filter_latest_run(entries.filter("found"))
    if logged_runs is not None:
        entries = broadcast_or_salted_join(
            entries, pending_runs, _BOARD_RUN_KEYS, runs.POSITION_COLUMNS, "semi"
        )
    postings = entries.filter("found").drop("found")

    def append_to_log() -> int:
        if logged_runs is not None and pending_runs.isEmpty():
            return 0
        receipts = sql(
            f"""
            SELECT run_id, source, {selection} AS selection, sum(n) AS n_postings
            FROM (SELECT run_id, source, 0 AS n FROM $pending
                  UNION ALL SELECT run_id, source, 1 FROM $postings)
            GROUP BY run_id, source
            """,
            pending=pending_runs,
            postings=postings,
        )
        sorted_postings = postings.orderBy("run_id", expr(runs.SORT_KEY))
        return event_log.append_events(sorted_postings, log, receipts)

    n_appended, n_snapshot, _ = run_concurrently(
        spark,
        append_to_log,
        partial(event_log.write_snapshot, latest_postings, snapshot),
        partial(_quarantine_entries, entries, output, partition_suffix),
    )
    return CollectionResult(postings, n_appended, n_snapshot)


def extract_run_postings(
    stored: StoredResponses,
    output: str,
    sources: Collection[str] = BOARDS,
    limit: int = LIMIT_PER_KEYWORD,
) -> DataFrame:
    """Extract the runs' postings, quarantining unusable responses and entries without a page."""
    entries, _ = run_concurrently(
        stored.url_lists.sparkSession,
        partial(runs.collect_entries, stored, sources, limit),
        partial(set_aside_responses, stored.by_kind(), output),
    )
    _quarantine_entries(entries, output)
    return entries.filter("found").drop("found")


def write_route(entries: DataFrame, output: str) -> DataFrame:
    """Write and return one route's raw postings, quarantining entries without a page."""
    entries = materialize(entries)
    postings, _ = run_concurrently(
        entries.sparkSession,
        partial(
            files.write_parquet,
            entries.filter("found").drop("found"),
            output,
            "raw_postings",
        ),
        partial(_quarantine_entries, entries, output),
    )
    return postings


def set_aside_responses(
    responses: Mapping[str, DataFrame], output: str, part: str = ""
) -> None:
    """Quarantine blocked and failed responses by kind. ``part`` is an optional partition suffix."""
    quarantine_tables = {
        f"{kind}_responses{part}": screening.filter_unusable(df)
        for kind, df in responses.items()
    }
    files.write_tables(quarantine_tables, f"{output}/set_aside")


def open_run_marts(spark: SparkSession, output: str) -> GroupedTables:
    """Open the enriched ``postings`` table and its three per-run marts, hash-bucketed by ``run_id``.

    There are many runs and most are small, so a partition per run would add excessive overhead.
    """
    schemas = {"postings": LAKE_TABLES["postings"], **MARTS}
    tables = PartitionedTables(
        spark,
        f"{output}/run_marts",
        column="bucket",
        main="postings",
        schemas={name: f"{schema}, run_id bigint" for name, schema in schemas.items()},
        derived={
            name: partial(_build_per_run, builder)
            for name, builder in marts.POSTING_MART_BUILDERS.items()
        },
    )
    return GroupedTables("run_id", tables)


def refresh_new_runs(
    stored: StoredResponses, rules: Rules, output: str
) -> GroupedTables:
    """Incrementally collect and refresh the runs that have no marts under ``output`` yet."""
    run_marts = open_run_marts(stored.url_lists.sparkSession, output)
    run_marts.tables.finish_pending()
    if run_marts.tables.exist():
        processed_runs = run_marts.read("role_ai_penetration")
        stored = stored.of_runs(
            stored.board_runs(BOARDS).join(processed_runs, "run_id", "anti")
        )
    return refresh_runs(extract_run_postings(stored, output), rules, output)


def refresh_runs(postings: DataFrame, rules: Rules, output: str) -> GroupedTables:
    """Write the given runs' snapshots and overwrite their marts, leaving other runs unchanged.

    Snapshots are aggregated as collected, without deduplication.
    """
    spark = postings.sparkSession
    delivery_number = (
        max(
            files.list_entry_numbers(spark, f"{output}/snapshots", "delivery-"),
            default=0,
        )
        + 1
    )
    snapshot_name = f"snapshots/delivery-{delivery_number}"
    n_postings = files.write_json(postings, output, snapshot_name)
    snapshots = validation.with_status(
        spread(read_postings(spark, f"{output}/{snapshot_name}", "lines"))
    )
    enriched = normalize.enrich_postings(
        validation.select_valid_records(snapshots, "run_id"), rules
    )

    run_marts = open_run_marts(spark, output)
    run_ids = materialize(postings.select("run_id").distinct())
    run_marts.replace_keys(run_ids, normalize.nested(enriched, "run_id"), n_postings)
    return run_marts


def _build_per_run(builder: Callable[..., DataFrame], postings: DataFrame) -> DataFrame:
    return builder(postings, by=["bucket", "run_id"]).hint("rebalance", "bucket")


def _filter_latest_run(df: DataFrame) -> DataFrame:
    return sql(
        "SELECT * FROM $rows WHERE run_id = (SELECT max(run_id) FROM $rows)", rows=df
    )


def _quarantine_entries(entries: DataFrame, output: str, part: str = "") -> None:
    unmatched_entries = entries.filter("NOT found")
    files.write_parquet(
        unmatched_entries, f"{output}/set_aside", f"entries_without_page{part}"
    )
