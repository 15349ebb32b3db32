"""K-means clusters and principal components of per-visitor vectors, held as ``array<double>`` columns."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    covar_pop,
    get,
    lit,
)

POINTS_PER_TASK = 200_000
MAX_INITIALIZATIONS = 10

# Round centres to this precision to mask floating-point differences caused by summation order across tasks.
CENTRE_DECIMALS = 10


def fit_centres(
    vectors: DataFrame,
    column: str,
    k: int = 3,
    max_iterations: int = 100,
    seed: int = 0,
) -> list[list[float]]:
    """Fit k-means and return ``k`` centres in ascending order, or one per distinct vector if there are fewer.

    Session count vectors have many duplicates, so the model is fitted to distinct vectors weighted by visitor
    count. They are partitioned and sorted by value, which makes the seeded initialization independent of the input
    partitioning. If a cluster ends up empty, the fit is retried with the next seed.
    """
    points = vectors.groupBy(column).count()
    n_distinct = points.count()
    if n_distinct <= k:
        return sorted(row[column] for row in points.take(k))

    partitioned = points.repartition(
        math.ceil(n_distinct / POINTS_PER_TASK), column
    ).sortWithinPartitions(column)
    training = partitioned.select(
        array_to_vector(column).alias("features"), "count"
    ).persist()
    try:
        for attempt in range(MAX_INITIALIZATIONS):
            model = KMeans(
                k=k,
                maxIter=max_iterations,
                tol=1e-6,
                seed=seed + attempt,
                weightCol="count",
            ).fit(training)
            if all(model.summary.clusterSizes):
                return sorted(
                    np.round(model.clusterCenters(), CENTRE_DECIMALS).tolist()
                )
    finally:
        training.unpersist()
    raise RuntimeError(
        f"k-means found fewer than {k} clusters from {MAX_INITIALIZATIONS} different starts"
    )


def assign_clusters(
    vectors: DataFrame, column: str, centres: list[list[float]]
) -> DataFrame:
    """Add the nearest ``centre`` and its index, ``cluster_no``."""
    distances = array(*[_squared_distance(column, centre) for centre in centres]).cast(
        "array<double>"
    )
    nearest_idx = (array_position(distances, array_min(distances)) - 1).cast("int")
    centre = get(lit(centres).cast("array<array<double>>"), "cluster_no")
    return vectors.withColumn("cluster_no", nearest_idx).withColumn("centre", centre)


def cluster(
    vectors: DataFrame,
    column: str,
    k: int = 3,
    max_iterations: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means and assign each row to a cluster. The input is scanned several times, so materialize it first."""
    return assign_clusters(
        vectors, column, fit_centres(vectors, column, k, max_iterations, seed)
    )


def project_pca(
    vectors: DataFrame, column: str, dimensions: int, k: int = 2
) -> DataFrame:
    """Add ``pc1`` to ``pc<k>``, the mean-centred vector's scores on the top ``k`` principal components.

    Means and covariances are computed in one aggregation; only the small covariance matrix is decomposed on the driver.
    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    features = [col(column)[index] for index in range(dimensions)]
    moments = vectors.agg(
        array(*[avg(feature) for feature in features]).alias("means"),
        array(*[covar_pop(x, y) for x in features for y in features]).alias(
            "covariances"
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    components = np.linalg.eigh(
        covariances.reshape(dimensions, dimensions)
    ).eigenvectors.T[::-1]

    scores = {}
    for component_no, component in enumerate(components[:k], start=1):
        loadings = component * np.sign(component[np.abs(component).argmax()])
        terms = zip(features, means.tolist(), loadings.tolist(), strict=True)
        scores[f"pc{component_no}"] = sum(
            (feature - mean) * loading for feature, mean, loading in terms
        )
    return vectors.withColumns(scores)


def _squared_distance(column: str, centre: list[float]) -> Column:
    diffs = [col(column)[index] - coordinate for index, coordinate in enumerate(centre)]
    return sum(diff * diff for diff in diffs)
