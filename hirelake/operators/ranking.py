"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import listed


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (a partial WindowGroupLimit), so a
    hot key shuffles at most ``limit`` rows per task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {listed(*keys)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit:d}"
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per group by ``order``."""
    return top_n_per_group(df, keys, order, 1).drop("place")
