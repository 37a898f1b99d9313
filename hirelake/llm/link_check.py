"""Verification of near-duplicate candidates, in tiles of bounded size.

Each tile emits only the edges that merge components, at most one per document, and skips pairs that
are already in the same component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr

from hirelake.functions.sqltext import sql
from hirelake.llm.parity_sketch import JaccardThreshold, build_bitmap_sketches
from hirelake.operators.components import connected_components
from hirelake.operators.skew import broadcast_or_salted_join
from hirelake.session import materialize

# A tile is a pair of slices. A document's weight is its shingle count plus a fixed overhead, which
# bounds both the byte size and the document count of a slice.
SLICE_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 1_000


def find_linked_components(
    members: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the connected components (``node``, ``component``) of matches within neighbourhoods.

    ``members`` has ``neighbourhood`` and ``doc_id``; ``sets`` has ``doc_id``, ``n_shingles`` and
    ``shingles``. A large neighbourhood is split into slices, and each is paired with the first,
    which connects a cluster of near-duplicates in linear time. Only the residual documents outside
    the largest component are then compared with every slice, so no match is missed.
    """
    sized_members = materialize(
        members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    slice_counts = materialize(
        _count_slices(sized_members, "slices").filter("n_members > 1").drop("n_members")
    )
    sliced = broadcast_or_salted_join(
        sized_members, slice_counts, ["neighbourhood"], "doc_id", "inner"
    ).withColumn("slice", expr("pmod(xxhash64(doc_id), slices)"))
    initial_tiles = sliced.selectExpr(
        "neighbourhood",
        "explode(IF(slice = 0, sequence(1L, greatest(slices - 1, 1)), array(slice))) AS tile",
        "doc_id",
        "doc_id AS component",
        "true AS probe",
    )
    components = connected_components(_check_tiles(initial_tiles, sets, threshold))
    if slice_counts.filter("slices > 2").isEmpty():
        return components

    residual_edges = _check_tiles(
        _build_residual_tiles(sliced.filter("slices > 2"), components), sets, threshold
    )
    return connected_components(residual_edges.union(components))


def _count_slices(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("neighbourhood").agg(
        ceil(F.sum(col("n_shingles") + DOCUMENT_WEIGHT) / SLICE_WEIGHT).alias(name),
        count("*").alias("n_members"),
    )


def _build_residual_tiles(sliced: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles pairing members outside a neighbourhood's largest component with all members."""
    labelled = sliced.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    largest_components = sql(
        """
        SELECT neighbourhood, max_by(component, (n, component)) AS largest
        FROM (SELECT neighbourhood, component, count(*) AS n FROM $labelled GROUP BY ALL)
        GROUP BY neighbourhood
        """,
        labelled=labelled,
    )
    members = broadcast_or_salted_join(
        labelled, materialize(largest_components), ["neighbourhood"], "doc_id"
    )
    batch_counts = materialize(
        _count_slices(members.filter("component <> largest"), "batches")
    )
    members = broadcast_or_salted_join(
        members, batch_counts, ["neighbourhood"], "doc_id", "inner"
    )

    def replicate_to_tiles(
        df: DataFrame, tile_ids_sql: str, is_probe: bool
    ) -> DataFrame:
        tile_sql = f"explode({tile_ids_sql}) AS tile"
        return df.selectExpr(
            "neighbourhood", tile_sql, "doc_id", "component", f"{is_probe} AS probe"
        )

    # The tile id, batch * slices + slice, pairs a batch of residuals with a slice of all members.
    batch_offset = "pmod(hash(doc_id), batches) * slices"
    residuals = members.filter("component <> largest")
    probes = replicate_to_tiles(
        residuals,
        f"sequence({batch_offset}, {batch_offset} + slices - 1)",
        is_probe=True,
    )
    return probes.union(
        replicate_to_tiles(
            members, "sequence(slice, batches * slices - 1, slices)", False
        )
    )


def _check_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    def check_tile(tile: pa.Table) -> pa.Table:
        return merge_linked(tile, threshold)

    with_shingles = tiles.join(sets.select("doc_id", "shingles"), "doc_id")
    return with_shingles.groupBy("neighbourhood", "tile").applyInArrow(
        check_tile, "a long, b long"
    )


def merge_linked(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Match ``probe`` rows against the tile; return edges from old to new ``component`` labels."""
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_bitmap_sketches(sets)
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    unprobed = np.ones(len(sets), bool)

    for row in np.flatnonzero(tile["probe"].to_numpy()):
        unprobed[row] = False
        candidates = np.flatnonzero(unprobed & (labels != labels[row]))
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
        for candidate in candidates[
            distances <= threshold.max_difference(sizes[row], sizes[candidates])
        ]:
            if labels[candidate] != labels[row] and threshold.links(
                sets[row], sets[candidate]
            ):
                min_label, max_label = sorted((labels[row], labels[candidate]))
                labels[labels == max_label] = min_label

    changed = labels != old_labels
    return pa.table({"a": old_labels[changed], "b": labels[changed]})
