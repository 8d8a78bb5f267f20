"""K-means clustering over a vector column."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently

# Convergence threshold for centroid movement. Assumes features of unit scale.
TOLERANCE = 0.01

# Every iteration lowers the cost, so the fit always converges, but MLlib still requires maxIter.
_UNLIMITED_PASSES = 2**31 - 1


def with_segments(df: DataFrame, k: int, starts: int = 3) -> DataFrame:
    """Fit k-means on `features` and add `segment`, the index of the nearest centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of `starts` runs is used.
    """
    min_hash, max_hash = df.agg(
        *[func(F.xxhash64("features")) for func in (F.min, F.max)]
    ).first()
    # MLlib requires at least two distinct points.
    if min_hash == max_hash:
        return df.withColumn("segment", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, maxIter=_UNLIMITED_PASSES, tol=TOLERANCE, seed=seed).fit(df)

    models = run_concurrently(
        df.sparkSession, *[partial(fit, seed) for seed in range(starts)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("segment").transform(df)
