"""Incrementally update the marts as postings arrive and change.

Each batch adds new posting versions to the running aggregates and retracts the versions they
replace. The marts are derived from these aggregates, so stored postings are never re-aggregated.
A batch reads and rewrites only the affected buckets, and shuffles only the affected postings.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.analytics import marts
from hirelake.functions.sqltext import sql
from hirelake.operators import normalize
from hirelake.operators.ranking import first_per_group
from hirelake.operators.taxonomy import Rules
from hirelake.schemas import SALARY_STRUCT, SKILL_STRUCT
from hirelake.session import materialize, run_concurrently
from hirelake.storage.marts import DEFAULT_DATABASE, MartStore
from hirelake.storage.partitioned import KeyedTables, PartitionedTables
from hirelake.streaming.landing import NORMALIZED_EVENT_SCHEMA
from hirelake.streaming.runner import LogStream
from hirelake.streaming.tables import BatchTable

_CHANGE_SCHEMA = f"""{NORMALIZED_EVENT_SCHEMA}, replaced struct<role: string, ai_inflected: boolean,
    skills: array<{SKILL_STRUCT}>, salary: {SALARY_STRUCT}>"""


class IncrementalAggregate(NamedTuple):
    """A table of running counts, with its aggregation function and derived marts."""

    name: str
    schema: str
    counts: tuple[str, ...]
    of_postings: Callable[..., DataFrame]
    marts: Mapping[str, Callable[[DataFrame], DataFrame]]


SALARY_AGGREGATE = IncrementalAggregate(
    "salary_tally",
    "role string, ai_inflected boolean, value double, n bigint, n_skills bigint",
    ("n", "n_skills"),
    marts.salary_tally,
    marts.SALARY_COUNT_MART_BUILDERS,
)
SKILL_AGGREGATE = IncrementalAggregate(
    "skill_tally",
    "role string, skill_id string, name string, facet bigint, ai_era boolean, n bigint",
    ("n",),
    marts.skill_tally,
    marts.SKILL_COUNT_MART_BUILDERS,
)


def current_postings(spark: SparkSession, output_dir: str) -> KeyedTables:
    """Return the ``current_postings`` table: the latest version of each posting by event time."""
    name = "current_postings"
    tables = PartitionedTables(
        spark, output_dir, "bucket", name, {name: NORMALIZED_EVENT_SCHEMA}
    )
    return KeyedTables("posting_id", tables)


def maintain_marts(
    stream: LogStream,
    rules: Rules,
    tallies: Collection[IncrementalAggregate] = (SALARY_AGGREGATE, SKILL_AGGREGATE),
    database: str = DEFAULT_DATABASE,
) -> StreamingQuery:
    """Upsert each batch's postings and refresh the marts derived from the given aggregates."""
    store = MartStore(stream.spark, stream.output, database)
    changelog = BatchTable(f"{stream.output}/posting_changes", _CHANGE_SCHEMA)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        current_table = current_postings(spark, stream.output)
        # A replayed batch may already have been upserted, so reuse the changes recorded first.
        compute_changes = partial(_get_changed_postings, events, current_table, rules)
        changes = changelog.write_once(spark, compute_changes, batch_id)
        signed_changes = sql(
            """
            SELECT role, ai_inflected, skills, salary, 1 AS sign FROM $changes
            UNION ALL SELECT replaced.*, -1 FROM $changes WHERE replaced IS NOT NULL
            """,
            changes=changes,
        )

        def refresh_marts(agg: IncrementalAggregate) -> None:
            table = BatchTable(f"{stream.output}/{agg.name}", agg.schema)
            delta = agg.of_postings(signed_changes, weight="sign")
            totals = table.add_to_totals(delta, agg.counts, batch_id)
            store.publish_from(totals, agg.marts)

        upsert = partial(current_table.upsert, changes.drop("replaced"))
        run_concurrently(
            spark, upsert, *(partial(refresh_marts, agg) for agg in tallies)
        )

    return stream.start(process_batch)


def _get_changed_postings(
    events: DataFrame, current_table: KeyedTables, rules: Rules
) -> DataFrame:
    """Return new and updated postings, normalized, with any previous version in ``replaced``."""
    latest_events = first_per_group(
        events, ["posting_id"], "event_time DESC, line_id DESC"
    )
    enriched = normalize.enrich_postings(latest_events, rules)
    incoming = materialize(normalize.nested(enriched, "line_id", "event_time"))
    return sql(
        """
        SELECT new.*, IF(old.posting_id IS NULL, NULL,
                         struct(old.role, old.ai_inflected, old.skills, old.salary)) AS replaced
        FROM $arrived new LEFT JOIN $stored old USING (posting_id)
        WHERE old.posting_id IS NULL
              OR (new.event_time, new.line_id) > (old.event_time, old.line_id)
        """,
        arrived=incoming,
        stored=current_table.rows_of(incoming),
    )
