"""Update the lake incrementally by merging newer events or backfilling new synonyms."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import sql
from hirelake.functions.text import join_sorted
from hirelake.jobs import intake, refresh
from hirelake.operators import normalize
from hirelake.operators.dedup import latest_postings
from hirelake.operators.ranking import first_per_group
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize
from hirelake.sources.dictionary import Dictionary
from hirelake.storage.lake import open_published_lake
from hirelake.storage.marts import DEFAULT_DATABASE, MartStore
from hirelake.storage.partitioned import KeyedTables
from hirelake.vocabulary.tags import with_cached_synonyms


class MissingTextError(LookupError):
    """A stored posting cannot be reprocessed because its source text was not provided."""


def merge_log(lines: DataFrame, rules: Rules, output: str) -> DataFrame:
    """Quarantine invalid log lines and merge the valid events into a published lake."""
    lake = open_published_lake(lines.sparkSession, output)
    events, _ = intake.split_log(lines, output)
    return merge_events(events, rules, lake)


def merge_events(
    events: DataFrame, rules: Rules, lake: KeyedTables, win_ties: bool = False
) -> DataFrame:
    """Upsert each posting's latest event if it is new or was fetched later than the stored row.

    Stale and duplicate events are ignored, so the merge is idempotent. Set ``win_ties`` to also
    accept an equal ``fetched_at`` when the events are known to have been logged after all stored
    rows. Returns each changed posting's id and ``action`` (``inserted`` or ``updated``).
    """
    candidates = normalize.enrich_postings(latest_postings(events, "line_id"), rules)
    candidates = materialize(normalize.nested(candidates))
    upserts = sql(
        f"""
        SELECT candidate.*, IF(stored.posting_id IS NULL, 'inserted', 'updated') AS action
        FROM $candidates candidate LEFT JOIN $stored stored USING (posting_id)
        WHERE stored.posting_id IS NULL
              OR struct(candidate.fetched_at) {">=" if win_ties else ">"} struct(stored.fetched_at)
        """,
        candidates=candidates,
        stored=lake.rows_of(candidates),
    )
    upserts = materialize(upserts)
    lake.upsert(upserts.drop("action"))
    return upserts.select("posting_id", "action")


def backfill_synonyms(
    text_sources: Sequence[DataFrame],
    dictionary: Dictionary,
    alias_cache: DataFrame,
    output: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Add cached surface forms as aliases, update the affected postings and republish the marts.

    ``text_sources`` are the valid records and events loaded or merged into the lake. Each stored
    posting is reprocessed from its exact source text; if any text is missing, this raises
    ``MissingTextError`` and leaves the lake unchanged. The updated dictionary, which later jobs
    should use, is written as a version under ``dictionary``. Returns a diff per updated posting.
    """
    spark = dictionary.spark
    lake = open_published_lake(spark, output)
    lake.tables.finish_pending()
    skills = with_cached_synonyms(dictionary.taxonomy(), alias_cache)
    new_dictionary = dictionary.write_version(skills, f"{output}/dictionary")

    join_keys = ["posting_id", "text_hash"]
    hashed = (
        df.selectExpr("posting_id", normalize.TEXT_HASH, "jd_text")
        for df in text_sources
    )
    stored = lake.read("postings").selectExpr(
        "* EXCEPT (role, in_cluster, skills, facets_present, ai_inflected)",
        "struct(role, skills, ai_inflected) AS old",
    )
    distinct_texts = first_per_group(
        reduce(DataFrame.union, hashed), join_keys, "jd_text"
    )
    reprocessed = normalize.with_role(
        stored.join(distinct_texts, join_keys, "left"), new_dictionary.rules()
    )
    reprocessed = normalize.nested(reprocessed, "old", "jd_text IS NULL AS lacks_text")
    changed = materialize(
        reprocessed.filter("lacks_text OR skills <> old.skills OR role <> old.role")
    )
    missing_text = changed.filter("lacks_text")
    n_missing, example_id = missing_text.selectExpr(
        "count(*)", "min(posting_id)"
    ).first()
    if n_missing:
        raise MissingTextError(
            f"{n_missing:,} stored postings, such as {example_id}, came from texts that were not "
            "given. Pass every input and event log that the lake was built from."
        )

    lake.upsert(normalize.nested(changed))
    refresh.publish(lake, MartStore(spark, output, database))
    added_skills_expr = "array_except(skills.skill_id, old.skills.skill_id)"
    return changed.selectExpr(
        "posting_id",
        f"{join_sorted(added_skills_expr)} AS added_skill_ids",
        f"size({added_skills_expr}) AS n_added",
        "old.role AS old_role",
        "role AS new_role",
        "old.ai_inflected AS old_ai_inflected",
        "ai_inflected AS new_ai_inflected",
    )
