"""Helpers for document tables with an integer ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, struct

from hirelake.operators.skew import get_broadcast_threshold, can_broadcast
from hirelake.session import materialize

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

_BLOOM_BITS_PER_ID = 3


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_id(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents with the given ids. Null ids never match.

    A small id set is broadcast and applied during the scan. A large one is first applied as a Bloom
    filter, so only matching documents and false positives are shuffled for the exact join.
    """
    ids = materialize(ids.select("doc_id"))
    lookup_col = unused_column_name(docs, "listed_id")
    join_type = "semi" if keep else "anti"
    id_matches = col("doc_id") == col(lookup_col)
    if can_broadcast(ids):
        return docs.join(broadcast(ids.toDF(lookup_col)), id_matches, join_type)

    bloom, might_contain = _bloom_filter(ids, lookup_col)
    filtered = docs.join(bloom, might_contain, "semi").join(
        ids.toDF(lookup_col), id_matches, join_type
    )
    return filtered if keep else filtered.union(docs.join(bloom, might_contain, "anti"))


def _bloom_filter(ids: DataFrame, col_name: str) -> tuple[DataFrame, Column]:
    """Build a Bloom filter in column ``col_name`` and return it with its membership predicate.

    The filter is stored as 64-bit words and sized to the broadcast threshold.
    """
    word_index = (
        f"pmod(xxhash64(bigint(doc_id)), {max(get_broadcast_threshold(ids), 1)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, hash({seed}, bigint(doc_id)) & 63)"
        for seed in range(_BLOOM_BITS_PER_ID)
    )
    words = ids.groupBy(expr(word_index).alias("word")).agg(
        expr(f"bit_or({bitmask}) AS bits")
    )
    bloom = broadcast(materialize(words.select(struct("word", "bits").alias(col_name))))
    predicate = f"doc_id IS NOT NULL AND {word_index} = {col_name}.word AND (({bitmask}) & ~{col_name}.bits) = 0"
    return bloom, expr(predicate)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, and all rows with a null id.

    Duplicates are detected from the ids alone, and only rows with a duplicate id are ranked.
    """
    counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = counts.filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    rank_col = unused_column_name(docs, "place")
    ranked = filter_by_id(docs, duplicate_ids, keep=True).withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return filter_by_id(docs, duplicate_ids, keep=False).union(deduplicated)
