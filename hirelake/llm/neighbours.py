"""Approximate nearest neighbour search with a permutation index (Amato and Savino, Infoscale 2008).

A vector is represented by its nearest pivots, ordered by distance. Each segment has an inverted
index from pivot to (row, rank of the pivot for that row). A search reads the posting lists of the
query's pivots, ranks the segment by Spearman's footrule, and reranks the top fraction by exact
Euclidean distance. Rows are hash-partitioned into segments by id, so duplicate vectors do not cause
skew.

Inputs have ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id or
vector is null, or if the vector is zero, has a null or non-finite component, or does not match the
index dimension. For duplicate ids, the greatest vector is used. The result is empty if there are no
vectors or no queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, row_number, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.blocks import sizes_to_offsets
from hirelake.session import materialize

# Limits imposed by the narrow integer types of postings, with headroom for uneven segment sizes.
MAX_PREFIX = 128
MAX_SEGMENT_ROWS = 25_000
# Queries are joined to segments in blocks, which are broadcast only if their total size is small.
BLOCK_QUERIES = 256
MAX_BROADCAST_NUMBERS = 4_000_000
# Number of candidate vectors sampled per pivot.
SAMPLE_PER_PIVOT = 3


@dataclass(frozen=True)
class Pivots:
    """Pivot coordinates and the number of nearest pivots used to represent a vector."""

    points: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, in ascending order of distance."""
        distances = np.square(self.points).sum(axis=1) - 2 * vectors @ self.points.T
        return np.argsort(distances, axis=1)[:, : self.prefix].astype(np.int32)


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, and one row per segment with its ids, vectors and inverted index."""

    pivots: Pivots
    segments: DataFrame


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    prefix: int = 128,
    segment_rows: int = 4096,
) -> PermutationIndex:
    """Index vectors of the most common dimension, choosing pivots from a bounded hash sample."""
    if prefix > MAX_PREFIX or segment_rows > MAX_SEGMENT_ROWS:
        raise ValueError(
            f"The limits are {MAX_PREFIX} pivots and {MAX_SEGMENT_ROWS} rows."
        )
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.where(size("embedding") == dim)

    # Sample by embedding hash so that duplicate vectors cannot dominate the pivot candidates.
    hashed = valid_vectors.select(xxhash64("embedding").alias("draw"), "embedding")
    sample_hashes = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(SAMPLE_PER_PIVOT * n_pivots)
    )
    sampled = (
        hashed.join(broadcast(sample_hashes), "draw")
        .groupBy("draw")
        .agg(F.min("embedding"))
    )
    sample_matrix = _to_matrix(sampled.toArrow().sort_by("draw").column(1), dim)
    points = _sample_kmeans_plus_plus(
        sample_matrix, min(n_pivots, math.ceil(len(sample_matrix) / 2))
    )
    pivots = Pivots(points, min(prefix, math.ceil(len(points) / 2)))

    # Vectors keep their input type, and each posting takes three bytes.
    schema = StructType.fromDDL(
        f"""ids array<long>, vectors {valid_vectors.schema["embedding"].dataType.simpleString()},
            list_starts array<long>, rows array<short>, places array<byte>"""
    )
    arrow_schema = to_arrow_schema(schema)

    def index_segment(segment: pa.Table) -> pa.Table:
        ids, matrix, pivot_ids = _index_vectors(segment, pivots)
        rows, pivot_ranks = np.divmod(
            np.argsort(pivot_ids, axis=None, kind="stable"), pivots.prefix
        )
        list_starts = sizes_to_offsets(
            np.bincount(pivot_ids.ravel(), minlength=len(points))
        )
        columns = {"list_starts": list_starts, "rows": rows, "places": pivot_ranks}
        return _to_single_row_table(ids=ids, vectors=matrix, **columns).cast(
            arrow_schema
        )

    segments = _group_by_partition(
        valid_vectors, math.ceil(n_rows / segment_rows)
    ).applyInArrow(index_segment, schema)
    return PermutationIndex(pivots, materialize(segments))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_share: float = 0.1,
    min_rerank: int = 200,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the distance in double precision; ties are broken by the smaller id. A query's own
    id is excluded. The top ``rerank_share`` of each segment, and at least ``min_rerank`` rows, are
    reranked, so a value of 1 is brute force. This is not an upper bound: the candidate list keeps
    doubling while its lower-ranked half contains several of the nearest neighbours, as happens
    within a cluster of near-duplicates.
    """
    pivots = index.pivots
    dim = index.pivots.points.shape[1]
    queries = _filter_valid_vectors(queries).where(size("embedding") == dim)
    n_queries = queries.count()
    n_blocks = max(math.ceil(n_queries / BLOCK_QUERIES), 1)

    def pack_query_block(block: pa.Table) -> pa.Table:
        ids, matrix, pivot_ids = _index_vectors(block, pivots)
        row = _to_single_row_table(
            query_ids=ids, query_vectors=matrix, query_pivots=pivot_ids
        )
        return row.append_column("part", block["part"][:1])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pair = {
                    name: batch[name][row].values.to_numpy()
                    for name in batch.column_names
                }
                rerank_depth = max(
                    math.ceil(rerank_share * len(pair["ids"])), min_rerank, k + 1
                )
                yield _search_segment(pair, k, rerank_depth)

    query_blocks = _group_by_partition(queries, n_blocks).applyInArrow(
        pack_query_block,
        "query_ids array<long>, query_vectors array<double>, query_pivots array<int>, part long",
    )
    if n_queries * (dim + pivots.prefix) <= MAX_BROADCAST_NUMBERS:
        query_blocks = broadcast(query_blocks)
    replicated_segments = index.segments.withColumn(
        "part", expr(f"explode(sequence(0L, {n_blocks - 1}))")
    )
    pairs = replicated_segments.join(query_blocks, "part").drop("part")
    candidates = pairs.mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def compute_recall(
    index: PermutationIndex, queries: DataFrame, found: DataFrame, k: int = 10
) -> float:
    """Return recall@k of ``found`` against brute-force search, or 1 if there are no neighbours."""
    ground_truth = search(index, queries, k, rerank_share=1.0)
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def footrule_distances(
    segment: dict[str, np.ndarray], query_pivots: np.ndarray
) -> np.ndarray:
    """Return the Spearman footrule distance from one query's pivot ranking to each segment row.

    A pivot missing from a prefix is assigned rank ``prefix``. Rows with no shared pivot therefore
    have distance prefix * (prefix + 1), and each shared pivot reduces it by
    2 * (prefix - max(row rank, query rank)).
    """
    prefix = len(query_pivots)
    starts = segment["list_starts"]
    sizes = starts[query_pivots + 1] - starts[query_pivots]
    posting_indices = np.arange(sizes.sum()) + np.repeat(
        starts[query_pivots] - sizes_to_offsets(sizes)[:-1], sizes
    )
    weights = prefix - np.maximum(
        segment["places"][posting_indices], np.repeat(np.arange(prefix), sizes)
    )
    overlap_scores = np.bincount(
        segment["rows"][posting_indices], weights, len(segment["ids"])
    )
    return prefix * (prefix + 1) - 2 * overlap_scores


def _search_segment(
    pair: dict[str, np.ndarray], k: int, rerank_depth: int
) -> pa.RecordBatch:
    """Find the ``k`` nearest neighbours in one segment for each query in a block.

    Reranking starts with the top ``rerank_depth`` rows by footrule distance.
    """
    ids, query_ids = pair["ids"], pair["query_ids"]
    vectors = pair["vectors"].reshape(len(ids), -1)
    queries = (
        pair[name].reshape(len(query_ids), -1)
        for name in ("query_vectors", "query_pivots")
    )
    results = []
    for query_id, vector, query_pivots in zip(query_ids, *queries):
        # Rows are sorted by id, so adding the row index breaks ties by id.
        sort_keys = footrule_distances(pair, query_pivots) * len(ids) + np.arange(
            len(ids)
        )
        ranked = np.sort(sort_keys.astype(np.int64)) % len(ids)
        rows, scores = _rerank(
            vectors, vector, ranked[ids[ranked] != query_id], k, rerank_depth
        )
        results.append((np.full(len(rows), query_id), ids[rows], scores))
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _rerank(
    vectors: np.ndarray, query: np.ndarray, ranked: np.ndarray, k: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest of the top ``ranked`` rows, with their exact distances."""
    while True:
        rows = ranked[:depth]
        scores = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = np.lexsort((rows, scores))[:k]
        if depth >= len(ranked) or np.count_nonzero(top_k >= depth // 2) <= k // 10:
            return rows[top_k], scores[top_k]
        depth *= 2


def _sample_kmeans_plus_plus(sample: np.ndarray, n_points: int) -> np.ndarray:
    """Select points by k-means++ seeding, so near-duplicates do not fill entire prefixes."""
    rng = np.random.default_rng(0)
    sq_norms = np.square(sample).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    selected = []
    for _ in range(n_points):
        selected.append(
            idx := np.argmax(min_sq_dists / rng.exponential(size=len(sample)))
        )
        min_sq_dists = np.minimum(
            min_sq_dists, sq_norms + sq_norms[idx] - 2 * (sample @ sample[idx])
        )
    return sample[selected]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors, deduplicated by id. Relies on NaN sorting above infinity."""
    valid_vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        """
        vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
        AND greatest(array_max(embedding), -array_min(embedding)) > 0
        AND greatest(array_max(embedding), -array_min(embedding)) < double('infinity')
        """
    )
    if vectors.groupBy("vec_id").count().where("count > 1").isEmpty():
        return valid_vectors
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )


def _group_by_partition(vectors: DataFrame, n_partitions: int) -> GroupedData:
    partition_id = expr(f"pmod(xxhash64(vec_id), {max(n_partitions, 1)})")
    return vectors.withColumn("part", partition_id).groupBy("part")


def _index_vectors(
    rows: pa.Table, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids in ascending order, their vectors, and each vector's nearest pivots."""
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["embedding"], pivots.points.shape[1])
    return rows["vec_id"].to_numpy(), matrix, pivots.nearest(matrix)


def _to_matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, length)
    )


def _to_single_row_table(**arrays: np.ndarray) -> pa.Table:
    columns = {
        name: pa.ListArray.from_arrays([0, a.size], a.ravel())
        for name, a in arrays.items()
    }
    return pa.table(columns)
