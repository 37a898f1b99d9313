"""Refine the manually defined role prototypes using the postings assigned to them."""

from pyspark.sql import DataFrame

from hirelake.functions.roles import ROLES, report_order
from hirelake.functions.sqltext import literals
from hirelake.learning.centroids import compute_centroids, distinct_points, point
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize


def refine_prototypes(
    enriched: DataFrame, rules: Rules, max_passes: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Iteratively reassign postings in the reported roles to the role with the nearest centroid.

    Returns each posting's initial role, final role and squared centroid distance, and the final
    prototypes as (role, skill_id, weight).
    """
    postings = enriched.selectExpr(
        "posting_id", f"{report_order('role')} AS start", point(rules)
    )
    postings = materialize(postings).filter(f"start <= {len(ROLES)}")
    points = distinct_points(postings, "start")
    prototypes = compute_centroids(points, "start", rules)
    for _ in range(max_passes - 1):
        new_prototypes = compute_centroids(points, prototypes.nearest(), rules)
        if new_prototypes.same_as(prototypes):
            break
        prototypes = new_prototypes

    assignments = postings.selectExpr(
        "*", f"{prototypes.nearest()} AS final"
    ).selectExpr(
        "posting_id",
        f"{_role_at('start')} AS start_role",
        f"{_role_at('final')} AS final_role",
        f"{prototypes.distance_to('final')} AS distance",
    )
    weights = prototypes.profiles(points.sparkSession, rules).selectExpr(
        f"{_role_at('group')} AS role", "skill_id", "share AS weight"
    )
    return assignments, weights


def _role_at(position: str) -> str:
    return f"element_at(array({literals(ROLES)}), {position})"
