"""Weighted k-means that guarantees non-empty clusters and converged centres.

MLlib provides the initial centres. It may return fewer than requested, and may have been fitted on only a summary
of the points, so the centres are refined on the full dataset with Lloyd iterations, each a single aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from hexgrowth.operators.nearest import with_nearest_constant


@dataclass(frozen=True)
class Cluster:
    """A cluster centre with the total weight, mean and RMS distance of its assigned points."""

    centre: tuple[float, ...]
    weight: int
    mean: tuple[float, ...]
    rms: float


def fit_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    tolerance: float,
    summary: DataFrame | None = None,
    seed: int = 0,
    max_steps: int = 1000,
) -> list[Cluster]:
    """Fit ``num_clusters`` clusters, or one per point if there are fewer points.

    ``points`` must be materialized, distinct and have a ``weight`` column. The fit converges when every centre is
    within ``tolerance * rms`` of its cluster's mean. Raises ``RuntimeError`` if that takes more than ``max_steps``
    iterations.
    """
    if points.isEmpty():
        return []
    vectors = (summary or points).select(
        array_to_vector(array(*feature_cols)).alias("features"), "weight"
    )
    # The block solver fails when there are fewer points than clusters.
    model = KMeans(
        k=max(num_clusters, 2), weightCol="weight", seed=seed, solver="row"
    ).fit(vectors)
    centres = [
        tuple(centre.tolist()) for centre in model.clusterCenters()[:num_clusters]
    ]
    for _ in range(max_steps):
        assigned = assign_clusters(points, feature_cols, centres)
        clusters = _summarise_clusters(assigned, feature_cols, centres)
        reseed_points = _find_reseed_points(
            assigned, feature_cols, num_clusters - len(clusters)
        )
        if not reseed_points and all(
            math.dist(cluster.centre, cluster.mean) <= tolerance * cluster.rms
            for cluster in clusters
        ):
            return clusters
        centres = [cluster.mean for cluster in clusters] + reseed_points
    raise RuntimeError(f"the centres are still moving after {max_steps} steps")


def assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of each point's ``nearest`` centre and its ``squared_distance``. Ties go to the lowest index."""
    return with_nearest_constant(points, feature_cols, dict(enumerate(centres)))


def _summarise_clusters(
    assigned: DataFrame,
    feature_cols: Sequence[str],
    centres: Sequence[tuple[float, ...]],
) -> list[Cluster]:
    # Clamp the mean to [min, max] so that rounding cannot move a single-point cluster's mean off that point.
    means_sql = ", ".join(
        f"greatest(min({c}), least(max({c}), sum(weight * {c}) / sum(weight)))"
        for c in feature_cols
    )
    cluster_stats = assigned.groupBy("nearest").agg(
        F.sum("weight").alias("weight"),
        expr(f"array({means_sql})").alias("mean"),
        expr("sqrt(sum(weight * squared_distance) / sum(weight))").alias("rms"),
    )
    rows = sorted(cluster_stats.collect())
    return [
        Cluster(centres[row.nearest], row.weight, tuple(row.mean), row.rms)
        for row in rows
    ]


def _find_reseed_points(
    assigned: DataFrame, feature_cols: Sequence[str], num_points: int
) -> list[tuple[float, ...]]:
    """Return up to ``num_points`` points with the largest weighted squared distance, to seed missing clusters."""
    if not num_points:
        return []
    sorted_by_cost = assigned.filter("squared_distance > 0").orderBy(
        expr("weight * squared_distance").desc(), *feature_cols
    )
    return [tuple(row) for row in sorted_by_cost.select(*feature_cols).take(num_points)]
