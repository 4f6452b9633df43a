"""Vendor clustering by the time-of-day distribution of pickups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import hour_of_day
from cabtally.sources.scratch import materialize
from cabtally.sources.tables import read_table

SLOTS_PER_DAY = 8


def build_pickup_profiles(trips: DataFrame) -> DataFrame:
    """Compute each vendor's `trip_count` and `profile`, the fraction of its pickups in each three-hour slot of the day."""
    shares_sql = ", ".join(
        f"count_if(hour div {24 // SLOTS_PER_DAY} = {slot}) / count(*)"
        for slot in range(SLOTS_PER_DAY)
    )
    return (
        trips.where("vendor_id IS NOT NULL AND pickup_ts IS NOT NULL")
        .withColumn("hour", hour_of_day("pickup_ts"))
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trip_count"), F.expr(f"array({shares_sql}) AS profile")
        )
    )


def cluster_vendors(
    trips: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each vendor's cluster, identified by its lowest vendor ID, and its profile's distance to the centroid."""
    profiles_df = materialize(build_pickup_profiles(trips))
    if (
        len(profiles_df.select("profile").distinct().take(num_clusters + 1))
        <= num_clusters
    ):
        clustered_df = profiles_df.withColumn("cluster", F.col("profile"))
    else:
        clustered_df = _fit_best_k_means(
            profiles_df.withColumn("features", array_to_vector(F.col("profile"))),
            num_clusters,
            num_runs,
        )

    centroid = F.array(
        *[F.avg(F.get("profile", slot)) for slot in range(SLOTS_PER_DAY)]
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.min("vendor_id").alias("cluster_id"), centroid.alias("centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{slot}] - centre[{slot}], 2)" for slot in range(SLOTS_PER_DAY)
    )
    return clustered_df.join(F.broadcast(centroids_df), "cluster").selectExpr(
        "vendor_id",
        "trip_count",
        "cluster_id",
        f"sqrt({squared_distance_sql}) AS centre_distance",
    )


def _fit_best_k_means(
    features_df: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Assign clusters with the lowest-cost k-means model, preferring models with no empty clusters.

    K-means finds only a local optimum, so it is run with several seeds.
    """
    k_means = KMeans(k=num_clusters, tol=0.0, maxIter=100, predictionCol="cluster")
    models = [
        k_means.fit(features_df, {k_means.seed: seed}) for seed in range(num_runs)
    ]
    models.sort(key=lambda model: model.summary.trainingCost)
    return next(
        (model for model in models if 0 not in model.summary.clusterSizes), models[0]
    ).transform(features_df)


def cluster_vendor_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the archive's vendors into four peer groups so that their report metrics can be compared."""
    return cluster_vendors(read_table(spark, sf_dir, "trips"))
