"""Joins and window functions that stay parallel under heavy key skew.

Both count rows per key first and use the standard plan if no key is hot, so pass them a table scan
or a materialized DataFrame. ``spark.hirelake.hotKeyRows`` sets the row threshold for a hot key, and
``spark.hirelake.broadcastRows`` sets the row limit for broadcasting a narrow table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from hirelake.functions.sqltext import listed, sql
from hirelake.session import materialize

HOT_KEY_ROWS_SETTING = "spark.hirelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_ROWS_SETTING = "spark.hirelake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 300_000
# Caps the broadcast list of salted keys. Any key beyond the cap has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Several salt buckets of a key can hash to the same partition, so over-split by this factor.
_SPLIT_FACTOR = 16


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is considered hot."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, with the number of salt buckets for each as ``parts``."""
    return _filter_hot_keys(
        df.groupBy(*keys).agg(expr("count(*) AS n_rows")), keys, "n_rows"
    )


def _filter_hot_keys(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    threshold = get_hot_key_threshold(counts_df)
    num_salts_expr = f"ceil({_SPLIT_FACTOR} * {count_col} / {threshold}) AS parts"
    return counts_df.filter(f"{count_col} > {threshold}").selectExpr(
        *keys, num_salts_expr
    )


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is small enough to broadcast."""
    return df.count() <= get_broadcast_threshold(df)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast join a narrow, materialized lookup table if it fits, else use ``salted_join``."""
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, row_id, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most one row per key, salting the hot keys.

    ``row_id`` is an expression that distinguishes rows with the same join key. If ``lookup_df`` has
    a column with the row count per key, pass its name as ``counted_in`` to avoid a scan of ``df``.
    """
    keys = list(keys)
    hot_keys = (
        _filter_hot_keys(lookup_df, keys, counted_in)
        if counted_in
        else find_hot_keys(df, keys)
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys, how)

    hot_keys = broadcast(
        materialize(hot_keys.orderBy(desc("parts")).limit(MAX_SALTED_KEYS))
    )
    num_salts_expr = (
        f"least(coalesce(parts, 1), {_SPLIT_FACTOR * get_shuffle_partitions(df)})"
    )
    salted_df = df.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (parts)", f"pmod(xxhash64({row_id}), {num_salts_expr}) AS salt"
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (parts)", f"explode(sequence(0L, {num_salts_expr} - 1)) AS salt"
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
    shifted: Sequence[str] = (),
    leading: Sequence[str] = (),
) -> DataFrame:
    """Add window columns partitioned by ``keys`` in ascending ``order``, which must have no ties.

    Adds ``running_X`` and ``total_X`` for each non-null column X in ``summed``,
    ``previous_X`` and ``next_X`` for each in ``shifted``, and ``first_X`` for each in ``leading``.
    """
    if not find_hot_keys(df, keys).isEmpty():
        return _with_sliced_window_columns(df, keys, order, summed, shifted, leading)
    group_window = f"PARTITION BY {listed(*keys)}"
    row_window = f"{group_window} ORDER BY {listed(*order)}"
    return df.selectExpr(
        "*",
        *(
            f"sum({x}) OVER ({row_window} ROWS UNBOUNDED PRECEDING) AS running_{x}"
            for x in summed
        ),
        *(f"sum({x}) OVER ({group_window}) AS total_{x}" for x in summed),
        *(f"lag({x}) OVER ({row_window}) AS previous_{x}" for x in shifted),
        *(f"lead({x}) OVER ({row_window}) AS next_{x}" for x in shifted),
        *(
            f"first({x}) OVER ({row_window} ROWS UNBOUNDED PRECEDING) AS first_{x}"
            for x in leading
        ),
    )


def _with_sliced_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str],
    shifted: Sequence[str],
    leading: Sequence[str],
) -> DataFrame:
    """Compute windows per range partition, propagating sums and boundary values between them.

    The cross-partition window processes only one summary row per group and partition.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), *keys, *map(expr, order)
    )
    sliced_df = materialize(partitioned_df.withColumn("slice", spark_partition_id()))

    group_window = f"PARTITION BY {listed(*keys)}"
    slice_window = f"{group_window} ORDER BY slice"
    sort_key = f"struct({listed(*order)})"
    summary_exprs = listed(
        *(
            f"sum(sum({x})) OVER ({slice_window}) - sum({x}) AS carried_{x}"
            for x in summed
        ),
        *(f"sum(sum({x})) OVER ({group_window}) AS total_{x}" for x in summed),
        *(
            f"lag(max_by({x}, {sort_key})) OVER ({slice_window}) AS before_{x}"
            for x in shifted
        ),
        *(
            f"lead(min_by({x}, {sort_key})) OVER ({slice_window}) AS after_{x}"
            for x in shifted
        ),
        *(
            f"first(min_by({x}, {sort_key})) OVER ({slice_window}) AS first_{x}"
            for x in leading
        ),
    )
    row_window = f"PARTITION BY piece ORDER BY {listed(*order)}"
    output_exprs = listed(
        *(
            f"carried_{x} + sum({x}) OVER ({row_window} ROWS UNBOUNDED PRECEDING) AS running_{x}"
            for x in summed
        ),
        *(f"total_{x}" for x in summed),
        *(
            f"lag({x}, 1, before_{x}) OVER ({row_window}) AS previous_{x}"
            for x in shifted
        ),
        *(f"lead({x}, 1, after_{x}) OVER ({row_window}) AS next_{x}" for x in shifted),
        *(f"first_{x}" for x in leading),
    )
    join_key = f"struct({listed(*keys)}, slice) AS piece"
    return sql(
        f"""
        SELECT {listed(*df.columns)}, {output_exprs}
        FROM (SELECT *, {join_key} FROM $sliced)
        JOIN (SELECT {join_key}, {summary_exprs} FROM $sliced GROUP BY {listed(*keys)}, slice)
        USING (piece)
        """,
        sliced=sliced_df,
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
