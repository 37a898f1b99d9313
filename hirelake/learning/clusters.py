"""Cluster postings by skills alone to find job profiles not covered by the predefined roles."""

import numpy as np
from pyspark.sql import DataFrame

from hirelake.functions.sqltext import sql
from hirelake.learning.centroids import (
    TIE_TOLERANCE,
    Centroids,
    compute_centroids,
    distinct_points,
    point,
)
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize

# k-means|| (Bahmani et al., VLDB 2012): each pass samples OVERSAMPLING candidates per cluster.
SEEDING_PASSES = 3
OVERSAMPLING = 2


def discover_clusters(
    enriched: DataFrame,
    rules: Rules,
    n_clusters: int = 12,
    max_passes: int = 20,
    tolerance: float = 0.002,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on postings with skills until the relative improvement is within ``tolerance``.

    Initialization and every iteration use all postings. Sampling is hash-based and sums are
    integers, so unlike MLlib's k-means the result does not depend on how the input is partitioned.

    Returns each posting's cluster and squared centroid distance, and each cluster's skill shares.
    """
    postings = materialize(
        enriched.filter("size(skills) > 0").selectExpr(
            "posting_id", "role", point(rules)
        )
    )
    points = distinct_points(postings)
    centroids = _init_centroids(points, rules, n_clusters)
    clusters = compute_centroids(points, centroids.nearest(), rules)
    for _ in range(max_passes - 1):
        # Reinitialize empty clusters at points far from the remaining centroids.
        centroids = _add_sampled_centroids(
            clusters.means, points, n_clusters - len(clusters.groups)
        )
        prev_inertia = clusters.scatter()
        clusters = compute_centroids(points, centroids.nearest(), rules)
        if clusters.scatter() >= prev_inertia * (1 - tolerance):
            break

    assignments = postings.selectExpr(
        "*", f"{centroids.nearest()} AS cluster_id"
    ).selectExpr(
        "posting_id",
        "role",
        "cluster_id",
        f"{clusters.distance_to('cluster_id')} AS distance",
    )
    profiles = clusters.profiles(points.sparkSession, rules)
    return assignments, profiles.toDF("cluster_id", "cluster_size", "skill_id", "share")


def _init_centroids(points: DataFrame, rules: Rules, n_clusters: int) -> Centroids:
    """Oversample centroids, assign postings to them, and merge them down to ``n_clusters``."""
    candidates = Centroids.at(np.zeros((0, len(rules.skills))))
    for _ in range(SEEDING_PASSES):
        candidates = _add_sampled_centroids(
            candidates.means, points, OVERSAMPLING * n_clusters
        )
    clusters = compute_centroids(points, candidates.nearest(), rules)

    means, sizes = clusters.means, np.array(clusters.sizes, float)
    while len(means) > n_clusters:
        # Ward's criterion: the increase in inertia from merging two clusters.
        sq_distances = np.array([np.square(means - mean).sum(axis=1) for mean in means])
        costs = sq_distances / np.add.outer(1 / sizes, 1 / sizes) + np.diag(
            np.full(len(sizes), np.inf)
        )
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged = np.average(means[pair], axis=0, weights=sizes[pair])
        means = np.vstack([np.delete(means, pair, axis=0), merged])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return Centroids.at(means)


def _add_sampled_centroids(
    centroids: np.ndarray, points: DataFrame, n_samples: int
) -> Centroids:
    """Add centroids sampled from all points, weighted by posting count times squared distance.

    Samples without replacement: each point gets an exponentially distributed key with its weight
    as the rate, and the points with the smallest keys are selected.
    """
    if n_samples == 0:
        return Centroids.at(centroids)
    distance = Centroids.at(centroids).least_distance() if len(centroids) else "1D"
    uniform = f"(pmod(xxhash64({len(centroids)}, point), {2**52}) + 0.5D) / {2**52}"
    samples = sql(
        f"""
        SELECT point FROM (SELECT *, explode(array({distance})) AS distance FROM $points)
        WHERE distance > {TIE_TOLERANCE}
        ORDER BY -ln({uniform}) / (n * distance), point LIMIT {n_samples:d}
        """,
        points=points,
    ).collect()
    vectors = np.zeros((len(samples), centroids.shape[1]))
    for vector, row in zip(vectors, samples):
        vector[row.point] = 1
    return Centroids.at(np.vstack([centroids, vectors]))
