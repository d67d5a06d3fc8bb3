"""K-means clustering that handles inputs with too few distinct points."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from docketry.frames import run_concurrently


def assign_clusters(
    df: DataFrame, kmeans: KMeans, num_restarts: int = 1
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the input rows with their cluster assignments, and the cluster centers.

    K-means can converge to a poor local optimum, so it is fitted ``num_restarts`` times and the lowest-cost model is kept.
    """
    sample_rows = df.select("features").distinct().take(2)
    if len(sample_rows) < 2:
        return df.withColumn(kmeans.getPredictionCol(), lit(0)), [
            row.features.toArray() for row in sample_rows
        ]
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimators = [
        kmeans.copy().setSolver("row").setSeed(kmeans.getSeed() + i)
        for i in range(num_restarts)
    ]
    models = run_concurrently(
        df.sparkSession, lambda estimator: estimator.fit(df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(df), best_model.clusterCenters()
