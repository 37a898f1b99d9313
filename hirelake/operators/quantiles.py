"""Exact medians of groups that are too large for one task.

Spark's ``median`` buffers a group's values in one task's memory. These functions instead take a
histogram, with a row count ``n`` per group and ``value``, and assign each value a rank range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import listed, sql
from hirelake.operators.skew import with_window_columns
from hirelake.session import materialize

_NUM_RANK_BUCKETS = 4096


def with_ranks(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's one-based ``first_rank`` and ``last_rank``, and its group's ``n_known``.

    Null values represent unknowns and do not count towards the ranks.
    """
    counts_df = materialize(
        histogram.selectExpr("*", "IF(value IS NULL, 0, n) AS known")
    )
    return with_window_columns(counts_df, keys, ["value"], summed=["known"]).selectExpr(
        "* EXCEPT (known, running_known, total_known)",
        "running_known - known + 1 AS first_rank",
        "running_known AS last_rank",
        "total_known AS n_known",
    )


def median_between_expr(start_rank: str, end_rank: str) -> str:
    """Build a SQL aggregate for the median of the values in an inclusive rank range."""
    lower, upper = (
        f"({start_rank} + {end_rank} + {offset}) DIV 2" for offset in (0, 1)
    )
    return f"(({_value_at_rank_expr(lower)} + {_value_at_rank_expr(upper)}) / 2)"


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute ``median``, ``n`` (rows), ``n_known`` (non-nulls) and ``aggregates`` per group."""
    return compute_medians_from_ranked(with_ranks(histogram, keys), keys, *aggregates)


def compute_medians_from_ranked(
    ranked_df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Like ``compute_medians``, for a histogram that already has rank columns."""
    return sql(
        f"""
        SELECT {listed(*keys, *aggregates)}, sum(n) AS n, max(n_known) AS n_known,
               {median_between_expr("1", "n_known")} AS median
        FROM $ranked GROUP BY {listed(*keys)}
        """,
        ranked=ranked_df,
    )


def lookup_values_by_rank(
    targets_df: DataFrame, ranked_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``value`` at each target row's ``rank`` within its group.

    ``targets_df`` must include the group's ``n_known``. The range join is bucketed by rank,
    so each rank is compared only with the few values that overlap its bucket.
    """

    def bucket_expr(rank: str) -> str:
        return f"{rank} * {_NUM_RANK_BUCKETS} DIV n_known"

    return sql(
        f"""
        SELECT wanted.* EXCEPT (zone), value
        FROM (SELECT *, {bucket_expr("rank")} AS zone FROM $wanted) wanted
        JOIN (SELECT {listed(*keys)}, value, first_rank, last_rank,
                     explode(sequence({bucket_expr("first_rank")}, {bucket_expr("last_rank")})) AS zone
              FROM $ranked WHERE value IS NOT NULL)
        USING ({listed(*keys)}, zone)
        WHERE rank BETWEEN first_rank AND last_rank
        """,
        wanted=targets_df,
        ranked=ranked_df,
    )


def _value_at_rank_expr(rank: str) -> str:
    return f"min(IF(last_rank >= {rank}, value, NULL))"
