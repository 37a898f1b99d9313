"""Lloyd's algorithm over postings represented as binary skill vectors.

Each vector is stored sparsely as ``point``, an array of skill indices into the dictionary. Each
iteration is a single aggregation that collects only a group-by-skill matrix to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sqltext import constant, let, listed, sql
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize

# Distances within this tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9

# For a binary vector x, |x - c|^2 is |c|^2 (base) plus 1 - 2c[i] (step) for each nonzero index i.
_DISTANCE = (
    "aggregate(point, centre.base, (total, place) -> total + centre.step[place])"
)


class Centroids(NamedTuple):
    """The non-empty groups in ascending order, their sizes, and their mean vectors as rows."""

    groups: list[int]
    sizes: list[int]
    means: np.ndarray

    @classmethod
    def at(cls, means: np.ndarray) -> "Centroids":
        """Create centroids from ``means``, numbered from 0, with no postings assigned."""
        return cls(list(range(len(means))), [0] * len(means), means)

    def same_as(self, other: "Centroids") -> bool:
        return self.groups == other.groups and np.array_equal(self.means, other.means)

    def scatter(self) -> float:
        """Return the within-cluster sum of squared distances (inertia)."""
        return float(np.dot(self.sizes, (self.means * (1 - self.means)).sum(axis=1)))

    def nearest(self) -> str:
        """Build SQL for the group nearest to ``point``, breaking ties by lowest group id."""
        threshold = f"array_min(spans) + {TIE_TOLERANCE}"
        is_nearest = let("reach", threshold, "transform(spans, span -> span <= reach)")
        position = let(
            "spans", self._distances(), f"int(array_position({is_nearest}, true))"
        )
        return f"get({constant(self.groups, 'array<int>')}, {position} - 1)"

    def least_distance(self) -> str:
        """Build SQL for the squared distance from ``point`` to the nearest centroid."""
        return f"array_min({self._distances()})"

    def distance_to(self, group_expr: str) -> str:
        """Build SQL for the squared distance from ``point`` to a group's centroid."""
        position = (
            f"int(array_position({constant(self.groups, 'array<int>')}, {group_expr}))"
        )
        return let(
            "centre",
            f"get({self._centres()}, {position} - 1)",
            f"greatest({_DISTANCE}, 0D)",
        )

    def profiles(self, spark: SparkSession, rules: Rules) -> DataFrame:
        """Return the group ``size`` and skill ``share`` for each skill in each ``group``."""
        rows = [
            {"group": group, "size": size, "skill_id": skill.skill_id, "share": share}
            for group, size, mean in zip(self.groups, self.sizes, self.means.tolist())
            for skill, share in zip(rules.skills, mean)
            if share
        ]
        schema = (
            "array<struct<group: int, size: bigint, skill_id: string, share: double>>"
        )
        return spark.sql(f"SELECT inline({constant(rows, schema)})")

    def _distances(self) -> str:
        return f"transform({self._centres()}, centre -> {_DISTANCE})"

    def _centres(self) -> str:
        terms = [
            {"base": mean @ mean, "step": (1 - 2 * mean).tolist()}
            for mean in self.means
        ]
        return constant(terms, "array<struct<base: double, step: array<double>>>")


def point(rules: Rules) -> str:
    """Build SQL for ``point``, the array of an enriched posting's skill indices."""
    skill_ids = constant([skill.skill_id for skill in rules.skills], "array<string>")
    return f"transform(skills, skill -> int(array_position({skill_ids}, skill.skill_id)) - 1) AS point"


def distinct_points(postings: DataFrame, *keys: str) -> DataFrame:
    """Count postings as ``n``, grouped by ``keys`` and ``point``, and materialize the result."""
    columns = listed(*keys, "point")
    counts = sql(
        f"SELECT {columns}, count(*) AS n FROM $postings GROUP BY ALL",
        postings=postings,
    )
    return materialize(
        counts.repartition(postings.sparkSession.sparkContext.defaultParallelism)
    )


def compute_centroids(points: DataFrame, group_expr: str, rules: Rules) -> Centroids:
    """Compute the count-weighted mean of ``points`` per value of the integer ``group_expr``."""
    n_skills = len(rules.skills)
    counts = sql(
        f"""
        SELECT member_of, place, sum(n) AS n
        FROM (SELECT {group_expr} AS member_of, point, n FROM $points)
        LATERAL VIEW explode(array_append(point, {n_skills})) AS place
        GROUP BY member_of, place
        """,
        points=points,
    ).collect()
    groups = sorted({row.member_of for row in counts})
    totals = np.zeros((len(groups), n_skills + 1), dtype="int64")
    for group, skill_index, n in counts:
        totals[groups.index(group), skill_index] = n
    return Centroids(groups, totals[:, -1].tolist(), totals[:, :-1] / totals[:, -1:])
