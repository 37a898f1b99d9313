"""Cross-document line deduplication in pure Spark SQL.

Text is split on line feeds; null or empty text counts as one empty line. A line's deduplication key
is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key has at least
``min_chars`` code points are kept only in the document with the smallest ``doc_id`` containing that
key. Duplicates within that document are preserved.

For duplicate ids, the row with the greatest text is used. Rows with a null id keep all their lines
and do not affect other documents. Empty input produces empty output.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    desc,
    expr,
    first,
    length,
    lit,
    struct,
    translate,
)

from hirelake.functions.sqltext import let, sql
from hirelake.llm.documents import (
    ASCII_SPACE,
    deduplicate_by_id,
    select_texts,
    unused_column_name,
)
from hirelake.operators.skew import get_shuffle_partitions
from hirelake.session import materialize

MIN_CHARS = 10

_LINES = r"split(coalesce(text, ''), '\n', -1)"
_KEY_COLUMNS = ("high", "low")
# A key is hot once it fills 1 / _HOT_KEYS_PER_PARTITION of a partition, estimated by sampling one
# line in every _LINES_PER_PROBE.
_HOT_KEYS_PER_PARTITION = 4
_LINES_PER_PROBE = 16


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines duplicated across documents; see ``apply_bitmaps`` for the output columns."""
    docs = deduplicate_by_id(docs)
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and ``keep`` for each document with lines to drop.

    ``keep`` is a run-length encoded bitmap: the zero-based ``start`` and the ``length`` of each run
    of retained lines. Ids must be unique. No text is shuffled.
    """
    # Retained runs are the gaps between dropped lines, with a sentinel at each end of the document.
    runs_sql = """
        zip_with(array_prepend(dropped, -1), array_append(dropped, n_lines),
                 (before, after) -> (before + 1 AS start, after - before - 1 AS length))
    """
    return sql(
        f"""
        SELECT doc_id, bigint(size(dropped)) AS n_dropped, filter({runs_sql}, r -> r.length > 0) AS keep
        FROM (SELECT doc_id, n_lines, sort_array(collect_list(position)) AS dropped
              FROM $repeats GROUP BY doc_id, n_lines)
        """,
        repeats=_find_duplicate_lines(materialize(_hash_lines(docs, min_chars))),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to the retained lines and add ``n_lines`` (original count) and ``n_dropped``.

    Existing columns with these two names are overwritten, and all others pass through.
    """
    bitmap_col = unused_column_name(docs, "bitmap")
    retained_sql = f"flatten(transform({bitmap_col}.keep, r -> slice(lines, r.start + 1, r.length)))"
    deduped_text_sql = let("lines", _LINES, rf"array_join({retained_sql}, '\n')")
    bitmap_structs = bitmaps.select(
        "doc_id", struct("n_dropped", "keep").alias(bitmap_col)
    )
    output_columns = {
        "text": expr(
            f"IF({bitmap_col} IS NULL, coalesce(text, ''), {deduped_text_sql})"
        ),
        "n_lines": expr(f"bigint(size({_LINES}))"),
        "n_dropped": expr(f"coalesce({bitmap_col}.n_dropped, 0)"),
    }
    return (
        docs.join(bitmap_structs, "doc_id", "left")
        .withColumns(output_columns)
        .drop(bitmap_col)
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash and line position of each key that meets the minimum length."""
    lines = (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_id", f"{_LINES} AS lines")
        .selectExpr("doc_id", "size(lines) AS n_lines", "lines")
        .selectExpr("doc_id", "n_lines", "posexplode(lines) AS (position, line)")
        .withColumn("line", btrim("line", lit(ASCII_SPACE)))
        .filter(length("line") >= min_chars)
        .withColumn(
            "key", translate("line", string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return lines.selectExpr(
        "xxhash64(1, key) AS high",
        "xxhash64(2, key) AS low",
        "doc_id",
        "position",
        "n_lines",
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose key also occurs in a document with a smaller id.

    Hashes are range-partitioned and sorted by document and position, so each window starts with the
    key's first occurrence. Hot keys are salted, and their minimum ``doc_id`` is broadcast to every
    salt bucket.
    """
    n_partitions = get_shuffle_partitions(lines)
    hot_keys = _find_hot_keys(lines, most=_HOT_KEYS_PER_PARTITION * n_partitions)
    salt_sql = (
        f"IF(first_of_hot IS NULL, 0, pmod(xxhash64(doc_id, position), {n_partitions}))"
    )
    salted = lines.join(broadcast(hot_keys), list(_KEY_COLUMNS), "left").withColumn(
        "slice", expr(salt_sql)
    )

    window = Window.partitionBy(*_KEY_COLUMNS, "slice").orderBy("doc_id", "position")
    first_doc_id = first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = salted.repartitionByRange(*_KEY_COLUMNS, "slice")
    return partitioned.withColumn(
        "first", coalesce("first_of_hot", first_doc_id)
    ).filter("doc_id > first")


def _find_hot_keys(lines: DataFrame, most: int) -> DataFrame:
    """Return the top ``most`` keys by sampled frequency, each with its exact minimum ``doc_id``."""
    sampled = lines.filter(f"pmod(hash(doc_id, position), {_LINES_PER_PROBE}) = 0")
    counts = sampled.groupBy(*_KEY_COLUMNS).count().filter("count > 1")
    top_keys = counts.orderBy(desc("count"), *_KEY_COLUMNS).limit(most)
    occurrences = lines.join(broadcast(top_keys), list(_KEY_COLUMNS), "semi")
    return materialize(
        occurrences.groupBy(*_KEY_COLUMNS).agg(F.min("doc_id").alias("first_of_hot"))
    )
