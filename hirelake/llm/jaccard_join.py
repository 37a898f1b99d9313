"""Exact Jaccard similarity self-join on documents' word shingles, using parity sketches.

1. Group documents with identical shingle sets into classes, each represented by its lowest id.
2. Prefilter by counting each document's sketch blocks that also occur elsewhere. Most documents
   have too few to match anything and are pruned.
3. Use a pigeonhole join to build candidate groups from the rest, on their rarest shared blocks.
4. Compare sketches within each candidate group and verify the close pairs (``link_check``).

No step caps its candidates or materializes all pairs in a group. Shingles are compared by their
64-bit hashes.

Null or blank texts have no shingles and never match. Rows with a null id never match either. When
rows share an id, the one whose text sorts last is used. Empty input produces an empty result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hirelake.functions.sqltext import sql
from hirelake.llm.blocks import map_blocks, sizes_to_offsets, release_memory
from hirelake.llm.documents import filter_by_id, deduplicate_by_id, select_texts
from hirelake.llm.link_check import find_linked_components
from hirelake.llm.parity_sketch import JaccardThreshold, build_shingle_sets
from hirelake.llm.words import find_run_starts, mix64
from hirelake.operators.skew import broadcast_or_salted_join, salted_join
from hirelake.session import materialize

SHINGLE_WIDTH = 5
JACCARD_THRESHOLD_PCT = 80

# A prefilter shard receives about one key for every two shingles.
_SHINGLES_PER_SHARD = 3_000_000
_KEY_OWNER_DTYPE = np.dtype([("doc_id", "<i8"), ("band", "u1"), ("needed", "<i4")])
_KNOWN_SHARED_SENTINEL = 0


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold_pct: int = JACCARD_THRESHOLD_PCT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Documents match when the Jaccard similarity of their ``width``-word shingles is at least
    ``threshold_pct`` percent. Each connected component is identified by its lowest id.
    """
    return _assign_components(
        select_texts(deduplicate_by_id(docs)), width, JaccardThreshold(threshold_pct)
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold_pct: int = JACCARD_THRESHOLD_PCT,
) -> DataFrame:
    """Keep each component's lowest-id document, preserving all columns regardless of their names."""
    docs = deduplicate_by_id(docs)
    components = _assign_components(
        select_texts(docs), width, JaccardThreshold(threshold_pct)
    )
    return filter_by_id(docs, components.filter("doc_id <> component_id"), keep=False)


def _assign_components(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    classes = _group_identical_sets(docs, width)
    n_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    prefiltered_ids = _prefilter_candidates(
        docs.filter("doc_id IS NOT NULL"), n_shingles, width, threshold
    )
    candidates = prefiltered_ids.join(
        classes.filter("doc_id = class_id"), "doc_id", "semi"
    )
    doc_sketches = materialize(
        map_blocks(
            filter_by_id(docs, candidates, keep=True),
            partial(_build_sketches, width=width, threshold=threshold),
            """doc_id long, n_shingles long, shingles binary,
               sketches array<struct<band: int, keys: array<long>, needed: int>>""",
        )
    )
    components = find_linked_components(
        _build_candidate_groups(doc_sketches), doc_sketches, threshold
    )
    labelled = broadcast_or_salted_join(
        classes, components.toDF("class_id", "component"), ["class_id"], "doc_id"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, class_id) AS component_id"
    )


def _group_identical_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles`` and ``class_id``, the lowest id with the same set."""

    def hash_shingle_sets(block: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(block["text"], width)
        return {
            "doc_id": block["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        }

    set_digests = materialize(
        map_blocks(
            docs, hash_shingle_sets, "doc_id long, n_shingles long, digest binary"
        )
    )
    duplicate_digests = sql(
        """
        SELECT digest, min(doc_id) AS least FROM $sets
        WHERE n_shingles > 0 GROUP BY digest HAVING count(doc_id) > 1
        """,
        sets=set_digests,
    )
    class_id_expr = "IF(least < doc_id, least, doc_id) AS class_id"
    joined = broadcast_or_salted_join(
        set_digests, materialize(duplicate_digests), ["digest"], "doc_id"
    )
    return materialize(joined.selectExpr("doc_id", "n_shingles", class_id_expr))


def _prefilter_candidates(
    docs: DataFrame, n_shingles: int, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return ids of documents sharing enough sketch blocks with the rest of the corpus to match.

    This is the only step that shuffles data for every sketch block of every document, so keys
    (truncated to 32 bits) and counts are sent as packed arrays. A false positive only adds an extra
    candidate.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shards = parallelism + n_shingles // _SHINGLES_PER_SHARD
    partition_keys = partial(
        _partition_keys, shards=shards, width=width, threshold=threshold
    )
    packed_keys = map_blocks(
        docs, partition_keys, "shard long, keys binary, holders binary"
    )

    def count_shared(shard: pa.Table) -> pa.Table:
        counts = _count_shared_keys(shard, shards)
        release_memory()
        return counts

    partial_counts = packed_keys.groupBy("shard").applyInArrow(
        count_shared, "shard long, n binary, holders binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        _filter_by_min_overlap, "doc_id long"
    )


def _partition_keys(
    block: pa.RecordBatch, shards: int, width: int, threshold: JaccardThreshold
) -> dict:
    """Hash-partition the block's sketch keys and their owners into one packed row per shard."""
    doc_shingles = zip(
        block["doc_id"].to_numpy(), build_shingle_sets(block["text"], width)
    )
    sketches = [
        (doc_id, sketch)
        for doc_id, shingles in doc_shingles
        for sketch in threshold.sketches(shingles)
    ]
    if not sketches:
        return {"shard": [], "keys": [], "holders": []}
    owners = np.array(
        [(doc_id, s.band, s.needed) for doc_id, s in sketches], _KEY_OWNER_DTYPE
    )
    keys = np.concatenate([sketch.keys for _, sketch in sketches])
    owner_indices = np.repeat(
        np.arange(len(owners)), [len(sketch.keys) for _, sketch in sketches]
    )

    # Two occurrences are enough to mark a key as shared. Replace the rest with a sentinel that is
    # partitioned by doc_id, so that no shard receives a hot key more than twice per block.
    order = np.argsort(keys)
    excess_indices = order[2:][keys[order[2:]] == keys[order[:-2]]]
    owner_shard_bits = mix64(owners["doc_id"].astype(np.uint64)) << 32
    keys[excess_indices] = (
        owner_shard_bits[owner_indices[excess_indices]] | _KNOWN_SHARED_SENTINEL
    )
    return _pack_by_shard(
        (keys >> 32) % shards,
        keys=keys.astype("<u4"),
        holders=owners.take(owner_indices),
    )


def _count_shared_keys(packed_keys: pa.Table, shards: int) -> pa.Table:
    """Count each owner's shared keys in this shard and partition the counts by ``doc_id``."""
    keys = _unpack_entries(packed_keys["keys"], "<u4")
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared = keys == _KNOWN_SHARED_SENTINEL
    is_shared[order[duplicate_positions]] = is_shared[
        order[duplicate_positions + 1]
    ] = True

    owners = _unpack_entries(packed_keys["holders"], _KEY_OWNER_DTYPE)[is_shared]
    starts = np.union1d(
        find_run_starts(owners["doc_id"]), find_run_starts(owners["band"])
    )
    counts = np.diff(starts, append=len(owners)).astype("<i4")
    owner_shards = mix64(owners["doc_id"][starts].astype(np.uint64)) % shards
    schema = pa.schema({"shard": pa.int64(), "n": pa.binary(), "holders": pa.binary()})
    return pa.table(
        _pack_by_shard(owner_shards, n=counts, holders=owners[starts]), schema
    )


def _filter_by_min_overlap(partial_counts: pa.Table) -> pa.Table:
    """Return ids of documents whose total shared key count reaches ``needed`` in any band."""
    owners = _unpack_entries(partial_counts["holders"], _KEY_OWNER_DTYPE)
    counts = {name: owners[name].copy() for name in _KEY_OWNER_DTYPE.names}
    counts["n"] = _unpack_entries(partial_counts["n"], "<i4")
    totals = (
        pa.table(counts)
        .group_by(_KEY_OWNER_DTYPE.names, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.select(["doc_id"]).filter(
        pc.greater_equal(totals["n_sum"], totals["needed"])
    )


def _pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per non-empty shard, with each column's entries packed as bytes."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shard_ids[order])
    packed = {
        name: _pack_entries(column.take(order), starts)
        for name, column in columns.items()
    }
    return {"shard": shard_ids[order[starts]].astype(np.int64), **packed}


def _pack_entries(entries: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack the entries into a binary array split at ``starts``, without a copy per slice."""
    offsets = pa.array(np.append(starts, len(entries)) * entries.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(entries.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_entries(packed: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _build_sketches(
    block: pa.RecordBatch, width: int, threshold: JaccardThreshold
) -> dict:
    """Build shingle sets and sketches. Expects documents with at least one shingle."""
    shingle_sets = build_shingle_sets(block["text"], width)
    sketches_per_doc = [list(threshold.sketches(shingles)) for shingles in shingle_sets]
    sketches = [sketch for doc_sketches in sketches_per_doc for sketch in doc_sketches]
    keys = pa.ListArray.from_arrays(
        sizes_to_offsets([len(sketch.keys) for sketch in sketches]),
        np.concatenate([sketch.keys for sketch in sketches]).view(np.int64),
    )
    bands = pa.array([sketch.band for sketch in sketches], pa.int32())
    min_overlaps = pa.array([sketch.needed for sketch in sketches], pa.int32())
    sketch_structs = pa.StructArray.from_arrays(
        [bands, keys, min_overlaps], ["band", "keys", "needed"]
    )
    return {
        "doc_id": block["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "shingles": [shingles.tobytes() for shingles in shingle_sets],
        "sketches": pa.ListArray.from_arrays(
            sizes_to_offsets([len(doc_sketches) for doc_sketches in sketches_per_doc]),
            sketch_structs,
        ),
    }


def _build_candidate_groups(doc_sketches: DataFrame) -> DataFrame:
    """Return (``neighbourhood``, ``doc_id``) rows such that every matching pair shares a group.

    Matching documents share at least ``needed`` keys, so each can skip its ``needed`` - 1 most
    frequent keys (prefix filtering), which keeps boilerplate out of the join. The remaining keys'
    buckets are then merged: a bucket's leader is its lowest ``doc_id``, and the bucket is assigned
    to the lowest leader among that document's buckets.
    """
    postings = doc_sketches.selectExpr("doc_id", "inline(sketches)").selectExpr(
        "doc_id", "band", "needed", "explode(keys) AS key"
    )
    buckets = postings.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    buckets = materialize(buckets.filter("holders > 1"))
    memberships = sql(
        """
        SELECT DISTINCT doc_id, leader FROM (
            SELECT doc_id, leader, needed,
                   sum(count(*)) OVER (PARTITION BY doc_id, band ORDER BY holders DESC, leader DESC)
                       AS as_common
            FROM $shared GROUP BY doc_id, band, needed, holders, leader)
        WHERE as_common >= needed
        """,
        shared=salted_join(
            postings, buckets, ["key"], "doc_id", "inner", counted_in="holders"
        ),
    )
    memberships = materialize(memberships)
    leader_mapping = (
        memberships.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "merged")
    )
    merged = broadcast_or_salted_join(
        memberships, materialize(leader_mapping), ["leader"], "doc_id"
    )
    return merged.selectExpr(
        "coalesce(merged, leader) AS neighbourhood", "doc_id"
    ).distinct()
