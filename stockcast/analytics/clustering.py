"""K-means clustering of products by seasonal consumption profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.calendar import is_valid_month
from stockcast.operators.cells import consumption_cells
from stockcast.runtime import checkpoint, map_concurrently

_MONTHS = range(1, 13)


def build_seasonal_profiles(ledger: DataFrame) -> DataFrame:
    """Return mean consumption per calendar month, normalized to sum to 1, for each product with all twelve months."""
    cells = consumption_cells(
        ledger.filter(is_valid_month() & (F.col("mtd_consumption") >= 0))
    )
    means = F.array(
        *(
            F.avg(F.when(F.col("calendar_month") == month, F.col("consumption")))
            for month in _MONTHS
        )
    )
    products = (
        cells.groupBy("productsku")
        .agg(means.alias("means"))
        .withColumn("total", _array_sum(F.col("means")))
    )
    shares = F.transform("means", lambda mean: mean / F.col("total"))
    return products.filter(F.col("total") > 0).select(
        "productsku", shares.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` to its centroid, using the best of ``n_restarts`` k-means runs.

    Clusters are numbered in order of their smallest product ID, so the numbering does not depend on the seed.
    """
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    features = profiles.withColumn("point", array_to_vector(F.col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="point",
            predictionCol="found",
            k=n_clusters,
            seed=seed,
            maxIter=30,
            initSteps=n_clusters,
            # The default block solver fails when there are fewer distinct points than clusters.
            solver="row",
        ).fit(features)

    best_model = min(
        map_concurrently(profiles.sparkSession, fit, range(n_restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    assignments = best_model.transform(features)
    centroid = F.array(*(F.avg(F.col("profile")[month - 1]) for month in _MONTHS))
    clusters = assignments.groupBy("found").agg(
        F.min("productsku").alias("first"), centroid.alias("centre")
    )
    sorted_clusters = clusters.agg(
        F.sort_array(F.collect_list(F.struct("first", "found", "centre"))).alias(
            "groups"
        )
    )
    indexed_clusters = sorted_clusters.select(
        F.posexplode("groups").alias("cluster_id", "group")
    ).select("cluster_id", "group.*")
    distance = F.sqrt(
        _array_sum(F.zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2))
    )
    return assignments.join(indexed_clusters, "found").select(
        "productsku", "profile", "cluster_id", distance.alias("distance")
    )


def _array_sum(values: Column) -> Column:
    """Return the sum of an array, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
