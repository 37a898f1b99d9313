"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.sqltext import sql
from hirelake.operators.skew import broadcast_or_salted_join
from hirelake.session import make_unique_path, materialize
from hirelake.storage.files import write_parquet

# Reusing a ranking for several passes collapses a shallow component into its first-ranked node.
_PASSES_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the non-null edges (a, b) with the minimum node of its ``component``.

    Each pass merges every node into its first-ranked neighbour, until no edges remain. The first
    ranking uses natural node order, which contracts a star centred on its minimum node in one pass.
    Later rankings use hashes, which remove a constant fraction of nodes even on a sorted chain, so
    the number of passes is logarithmic in the size of the largest component.
    """
    edges = materialize(edges.select("a", "b"))
    staging_dir = make_unique_path(edges.sparkSession, "components")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(
                _find_representatives(edges, len(mappings) // _PASSES_PER_RANKING)
            )
        )
        # A checkpoint would inherit the joins' size estimate, whose digit count triples each pass
        # until planning stalls. Writing to Parquet resets the estimate to the actual size.
        edges = write_parquet(
            _contract_edges(edges, mappings[-1]), staging_dir, f"edges-{len(mappings)}"
        )

    roots = mappings.pop().toDF("node", "root")
    for mapping in reversed(mappings):
        joined_df = broadcast_or_salted_join(
            mapping, roots.toDF("leader", "root"), ["leader"], "node"
        )
        roots = materialize(
            joined_df.selectExpr("node", "coalesce(root, leader) AS root")
        )
    labels = materialize(roots.groupBy("root").agg(F.min("node").alias("component")))
    return materialize(
        broadcast_or_salted_join(roots, labels, ["root"], "node").select(
            "node", "component"
        )
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the first-ranked node among itself and its neighbours."""
    min_by_hash = f"min_by(neighbour, xxhash64({seed}, neighbour))"
    return sql(
        f"""
        SELECT node, {min_by_hash if seed else "min(neighbour)"} AS leader
        FROM $edges
        LATERAL VIEW explode(array(a, b)) AS node
        LATERAL VIEW explode(array(a, b)) AS neighbour
        GROUP BY node
        """,
        edges=edges,
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    a_mapped_df = broadcast_or_salted_join(
        edges, mapping.toDF("a", "x"), ["a"], "b", "inner"
    )
    mapped_df = broadcast_or_salted_join(
        a_mapped_df, mapping.toDF("b", "y"), ["b"], "a", "inner"
    )
    return (
        mapped_df.filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
