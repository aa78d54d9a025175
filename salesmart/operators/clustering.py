"""Deterministic k-means clustering, independent of input layout and execution environment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from salesmart.operators.parallelism import map_concurrently

_POINTS_PER_TASK = 200_000
# Effectively unlimited: every iteration lowers the cost, so the fit always converges, but MLlib requires a limit.
_MAX_ITERATIONS = 2**31 - 1


def k_means(
    points: DataFrame,
    key: str,
    num_clusters: int,
    num_runs: int = 1,
    tolerance: float = 0.01,
) -> KMeansModel:
    """Return the lowest-cost model from ``num_runs`` fits on the ``features`` of ``points``, which must not be empty.

    Each fit runs until no centroid moves by more than ``tolerance``. Initial centroids are sampled by row position,
    so rows are first partitioned and sorted by their unique ``key``, with a partition count that depends only on the
    row count. Fewer distinct points than ``num_clusters`` yield fewer clusters, which only the row solver supports.
    """
    sorted_points = points.repartition(
        -(-points.count() // _POINTS_PER_TASK), key
    ).sortWithinPartitions(key)
    params = dict(k=num_clusters, maxIter=_MAX_ITERATIONS, tol=tolerance, solver="row")
    models = map_concurrently(
        points.sparkSession,
        lambda seed: KMeans(seed=seed, **params).fit(sorted_points),
        range(num_runs),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
