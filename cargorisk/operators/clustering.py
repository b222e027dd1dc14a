"""k-means with a deterministic initialization that gives reproducible results and bounds the cost."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.operators.ranking import with_position
from cargorisk.sources.scratch import checkpoint


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    start_order: Sequence[str],
    tolerance: float = 0.01,
) -> DataFrame:
    """Add a ``cluster`` column, from 0 to ``k - 1``, using Lloyd's algorithm.

    The initial clusters are ``k`` equal-sized buckets of the points sorted by ``start_order``. No
    iteration increases the cost, so the result is never worse than that split, which random
    initialization cannot guarantee. Each iteration runs one aggregation and collects only the ``k``
    centroids. It stops when the fraction of points that would be reassigned is at most ``tolerance``.
    """
    ranked = checkpoint(with_position(points, start_order))
    n_points = ranked.count()
    bucket_ends = accumulate(
        n_points // k + (index < n_points % k) for index in range(k)
    )
    initial_assignment = " + ".join(
        f"IF(position > {end}, 1, 0)" for end in bucket_ends
    )

    def run_iteration(current: str, previous: str) -> tuple[str, int]:
        """Recompute the centroids of the ``current`` assignment.

        Returns the SQL for the next assignment and the number of points reassigned between
        ``previous`` and ``current``.
        """
        clusters = (
            ranked.selectExpr(
                *features, f"{current} AS cluster", f"{previous} AS previous"
            )
            .groupBy("cluster")
            .agg(F.expr("count_if(cluster <> previous)"), *map(F.avg, features))
            .collect()
        )
        centroids = {cluster: centroid for cluster, _, *centroid in clusters}
        return _nearest_centroid_sql(features, centroids), sum(
            count for _, count, *_ in clusters
        )

    assignment, _ = run_iteration(initial_assignment, initial_assignment)
    candidate, _ = run_iteration(assignment, assignment)
    while True:
        next_candidate, n_reassigned = run_iteration(candidate, assignment)
        if n_reassigned <= tolerance * n_points:
            return ranked.selectExpr(*points.columns, f"{assignment} AS cluster")
        assignment, candidate = candidate, next_candidate


def _nearest_centroid_sql(
    features: Sequence[str], centroids: dict[int, list[float]]
) -> str:
    """Build a SQL expression for the cluster id of the nearest centroid."""
    candidates = ["(CAST('Infinity' AS DOUBLE), 0)"]
    for cluster, centroid in sorted(centroids.items()):
        diffs = (
            f"({name} - {value!r}D)"
            for name, value in zip(features, centroid, strict=True)
        )
        squared_distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        candidates.append(f"({squared_distance}, {cluster})")
    return f"array_min(array({', '.join(candidates)})).col2"
