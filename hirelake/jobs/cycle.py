"""Recurring jobs that keep a lake and its marts up to date."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hirelake.collection.runs import StoredResponses
from hirelake.jobs import collect, intake, merge, refresh, tags
from hirelake.operators.taxonomy import Rules
from hirelake.sources.dictionary import Dictionary
from hirelake.sources.event_log import read_segments
from hirelake.storage import event_log, files
from hirelake.storage.lake import open_published_lake, open_lake
from hirelake.storage.marts import DEFAULT_DATABASE, MartStore
from hirelake.vocabulary.resolvers import Resolver


class CycleResult(NamedTuple):
    """Counts of the postings appended to the log and upserted into the lake in one cycle."""

    n_appended: int
    n_changed: int


class MaintenanceResult(NamedTuple):
    """The surface forms sent to the resolver, with their outcomes, and the updated postings."""

    asked: DataFrame
    changed: DataFrame


def run_cycle(
    responses: StoredResponses,
    rules: Rules,
    log_path: str,
    output: str,
    database: str = DEFAULT_DATABASE,
) -> CycleResult:
    """Append new runs to the log, merge new segments into the lake, and republish the marts.

    The latest fetch of each posting is kept, with ties going to the last one logged. Segments are
    checkpointed only after the marts are published, and every step is idempotent, so an interrupted
    cycle can be rerun. If there are no new segments, the lake and marts are left unchanged.
    """
    spark = responses.url_lists.sparkSession
    checkpoint_path = f"{output}/_cycles"
    collected = collect.collect(responses, output, log_path, f"{output}/snapshot")
    last_processed = max(
        files.list_entry_numbers(spark, checkpoint_path, event_log.SEGMENT_PREFIX),
        default=0,
    )
    segments = [
        number
        for number in event_log.segments(spark, log_path)
        if number > last_processed
    ]
    if not segments:
        return CycleResult(collected.n_appended, 0)

    lake = open_lake(spark, output)
    lines = read_segments(spark, log_path, segments)
    events, _ = intake.split_log(
        lines, output, f"quarantine/cycle_lines/segment={segments[0]}"
    )
    changed = merge.merge_events(events, rules, lake, win_ties=True)
    refresh.publish(lake, MartStore(spark, output, database))
    files.touch(spark, f"{checkpoint_path}/{event_log.segment_name(segments[-1])}")
    return CycleResult(collected.n_appended, changed.count())


def maintain_dictionary(
    details: DataFrame,
    text_sources: Sequence[DataFrame],
    dictionary: Dictionary,
    cache_path: str,
    resolver: Resolver,
    output: str,
    retry: bool = False,
    database: str = DEFAULT_DATABASE,
) -> MaintenanceResult:
    """Resolve unknown tags in ``details``, update the alias cache, and backfill the lake from it.

    See ``tags.resolve_unknown`` and ``merge.backfill_synonyms``. Unless ``retry`` is set, a rerun
    sends no tags to the resolver and makes no changes.
    """
    open_published_lake(dictionary.spark, output)
    taxonomy = dictionary.taxonomy()
    attempts = tags.resolve_unknown(
        details, taxonomy, cache_path, resolver, output, retry
    )
    cache = tags.read_cache(dictionary.spark, cache_path)
    return MaintenanceResult(
        attempts,
        merge.backfill_synonyms(text_sources, dictionary, cache, output, database),
    )
