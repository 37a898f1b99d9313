import math

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import neighbours
from tests.llm.made_up import with_conflicting_columns
from tests.support import rows


def table(spark, vectors):
    ids, values = zip(*vectors) if (vectors := list(vectors)) else ((), ())
    columns = pa.array(ids, pa.int64()), pa.array(values, pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def points(distribution):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(8_000, 64))
    if distribution == "clustered":
        matrix += 3 * rng.normal(size=(8, 64))[rng.integers(8, size=8_000)]
    if distribution == "a third near copies":
        matrix[::3] = matrix[1] + 0.01 * matrix[::3]
    return matrix.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("shape", ["even", "clustered", "a third near copies"])
def test_recall_against_brute_force(spark, shape, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_NUMBERS", 10**6 * (shape != "even"))
    matrix = points(shape)
    vectors = table(spark, enumerate(matrix.tolist()))
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id % 100 = 0")
    result = neighbours.search(index, queries)

    result_rows, hits = sorted(rows(result)), 0
    for query_id in range(0, 8_000, 100):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        _, ranks, ids, scores = zip(*(row for row in result_rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(sorted(distances[list(ids)]), rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / 800 >= 0.95
    assert neighbours.compute_recall(index, queries, result) == pytest.approx(
        hits / 800
    )


def test_inverted_index_computes_footrule_distance_between_pivot_rankings(spark):
    matrix = np.random.default_rng(2).normal(size=(60, 5)).astype(np.float32)
    index = neighbours.build_index(
        table(spark, enumerate(matrix.tolist())), n_pivots=20, prefix=6
    )
    segment = {
        name: np.array(values)
        for name, values in index.segments.first().asDict().items()
    }
    nearest_pivots = index.pivots.nearest(matrix.astype(np.float64))
    pivot_ranks = np.full((60, 20), 6)
    np.put_along_axis(pivot_ranks, nearest_pivots, np.arange(6)[None], axis=1)
    distances = neighbours.footrule_distances(segment, nearest_pivots[7])
    assert (
        distances.tolist() == np.abs(pivot_ranks - pivot_ranks[7]).sum(axis=1).tolist()
    )


def test_duplicate_vectors_are_split_across_segments_and_ties_break_by_id(spark):
    vectors = table(spark, ((n, [1.0, float(n % 2 * n)]) for n in range(3_000)))
    index = neighbours.build_index(vectors, n_pivots=32, segment_rows=1_000)
    assert max(rows(index.segments.selectExpr("size(ids)")))[0] < 1_200
    result = neighbours.search(index, vectors.filter("vec_id = 4"), k=3)
    assert rows(result) == [(4, 1, 0, 0.0), (4, 2, 2, 0.0), (4, 3, 6, 0.0)]


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [(0, [1, 0]), (-100, [4, 4]), (7, [-2, 0]), (7, [-2, 0]), (7, [-3, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, math.inf],
        [-math.inf, 1],
        [1],
    ]
    invalid_rows = [
        (100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)
    ] + [(None, [1, 1])]
    vectors = with_conflicting_columns(table(spark, valid_rows + invalid_rows))
    result = neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )
    assert set(rows(result)) == {
        (0, 1, 7, 3.0),
        (0, 2, -100, 5.0),
        (-100, 1, 0, 5.0),
        (-100, 2, 7, math.sqrt(52)),
    }


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, vectors):
    vectors = table(spark, vectors)
    assert rows(neighbours.search(neighbours.build_index(vectors), vectors)) == []
