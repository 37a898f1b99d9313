"""Skew-resistant exact deduplication that avoids shuffling heavily duplicated texts.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each
group keeps one canonical row: the longest original text, then the lowest ``doc_id`` (nulls last).
If rows tie on both, including identical rows, exactly one is kept. Empty input produces an empty
result.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly, and their
canonical entries are broadcast so their duplicates are resolved map-side. All other digests are
shuffled, and none accounts for more than 1 / (``counters`` + 1) of the rows.
"""

import heapq
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from hirelake.llm.documents import ASCII_SPACE, filter_by_id, unused_column_name
from hirelake.session import materialize

HEAVY_HITTER_COUNTERS = 4096


def mark_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    return _resolve_duplicates(_build_digest_entries(docs), counters).selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Drop duplicate documents, preserving all input columns regardless of their names.

    Duplicates are identified by digest and dropped by id to avoid shuffling the texts. Only rows
    with an ambiguous id (null, or shared by both kept and dropped rows) are shuffled with their
    texts.
    """
    resolved = materialize(
        _resolve_duplicates(_build_digest_entries(docs), counters).select(
            "digest", "claim", "kept"
        )
    )
    status_by_id = resolved.groupBy("claim.doc_id").agg(
        bool_or("kept").alias("some_stay"), bool_and("kept").alias("all_stay")
    )
    ids_with_drops = materialize(status_by_id.filter("NOT all_stay"))
    retained_docs = filter_by_id(
        docs.filter("doc_id IS NOT NULL"), ids_with_drops, keep=False
    )
    ambiguous_docs = filter_by_id(docs, ids_with_drops.filter("some_stay"), keep=True)
    ambiguous_docs = ambiguous_docs.union(docs.filter("doc_id IS NULL"))
    return retained_docs.union(
        _select_canonical_rows(ambiguous_docs, resolved.filter("kept"))
    )


def _select_canonical_rows(docs: DataFrame, canonical_keys: DataFrame) -> DataFrame:
    """Return one row for each canonical (``digest``, ``claim``) pair present in ``docs``."""
    digest_col, canonical_col, rank_col = (
        unused_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    digest_window = Window.partitionBy(digest_col).orderBy(_priority_key(), "text")
    ranked = docs.withColumn(digest_col, _digest()).withColumn(
        rank_col, row_number().over(digest_window)
    )
    canonical_keys = canonical_keys.select(
        struct("digest", "claim").alias(canonical_col)
    )
    is_canonical = (col(canonical_col)["digest"] == col(digest_col)) & (
        col(canonical_col)["claim"] == _priority_key()
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, is_canonical, "semi")
        .drop(digest_col, rank_col)
    )


def _resolve_duplicates(entries: DataFrame, counters: int) -> DataFrame:
    """Add each entry's canonical priority key (``winner``), ``group_size`` and ``kept`` flag."""
    joined = entries.join(
        broadcast(resolve_heavy_hitters(entries, counters)), "digest", "left"
    )
    is_known_duplicate = coalesce(col("claim") != col("winner"), lit(False))

    digest_window = Window.partitionBy("digest")
    known_duplicates = joined.filter(is_known_duplicate).withColumn("kept", lit(False))
    shuffled = joined.filter(~is_known_duplicate).withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": coalesce("group_size", count("*").over(digest_window)),
            "kept": row_number().over(digest_window.orderBy("claim")) == 1,
        }
    )
    return known_duplicates.unionByName(shuffled)


def resolve_heavy_hitters(entries: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` duplicated digests with their exact ``group_size`` and ``winner``."""
    candidates = entries.join(
        broadcast(find_frequent_digests(entries, counters)), "digest", "semi"
    )
    digest_stats = candidates.groupBy("digest").agg(
        count("*").alias("group_size"), F.min("claim").alias("winner")
    )
    return materialize(digest_stats.filter("group_size > 1"))


def find_frequent_digests(entries: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` digests, including all with over 1 / (counters + 1) of the rows.

    Per-partition Misra-Gries summaries are merged by summing their counters and keeping the largest
    (Agarwal et al., PODS 2012).
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary: Counter[bytes] = Counter()
        for batch in batches:
            summary.update(batch["digest"].to_numpy(zero_copy_only=False))
            if len(summary) > counters:
                cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
                summary = Counter(
                    {digest: n - cutoff for digest, n in summary.items() if n > cutoff}
                )
        digests = pa.array(summary.keys(), "binary")
        weights = pa.array(summary.values(), "int64")
        yield pa.record_batch({"digest": digests, "weight": weights})

    summaries = entries.select("digest").mapInArrow(
        summarise_partition, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    return merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")


def _build_digest_entries(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(_digest().alias("digest"), _priority_key().alias("claim"))
    )


def _digest() -> Column:
    text = coalesce("text", lit(""))
    for space in ASCII_SPACE:
        text = replace(text, lit(space))
    return unhex(sha2(text, 256))


def _priority_key() -> Column:
    """Build the sort key that ranks duplicates. The row with the smallest key is kept."""
    return struct(
        expr("-coalesce(length(text), 0)").alias("shortness"),
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
    )
