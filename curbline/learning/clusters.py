"""Cluster zones by hourly demand profile, for example morning, evening and night peaks."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    negative,
    row_number,
    sequence,
    struct,
    transform,
)

from curbline.operators.joins import filter_by_zones
from curbline.session import run_concurrently
from curbline.storage import materialize


def build_hourly_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int = 24
) -> DataFrame:
    """Return ``trips``, ``peak_hour`` and 24 hourly ``shares`` per zone with enough pickups."""
    hourly_counts = (
        trips.filter(isnotnull("pickup_datetime"))
        .groupBy(
            col("pulocationid").alias("locationid"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .count()
    )
    shares = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("trips"),
    )
    return (
        filter_by_zones(hourly_counts, zones, "locationid")
        .groupBy("locationid")
        .agg(
            F.sum("count").alias("trips"),
            F.min(struct(negative("count"), "hour"))["hour"].alias("peak_hour"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("trips") >= min_trips)
        .select("locationid", "trips", "peak_hour", shares.alias("shares"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, n_init: int = 3) -> DataFrame:
    """Run k-means to convergence and replace ``shares`` with the assigned ``cluster_no``.

    K-means converges to a local optimum, so the lowest-cost model of ``n_init`` runs is used. With
    at most ``k`` distinct profiles, each gets its own cluster.
    """
    materialized_df = materialize(profiles.sortWithinPartitions("locationid"))
    distinct_profiles = materialized_df.select("shares").distinct()
    if distinct_profiles.count() <= k:
        cluster_no = row_number().over(Window.orderBy("shares")) - 1
        return materialized_df.join(
            distinct_profiles.withColumn("cluster_no", cluster_no), "shares"
        ).drop("shares")

    features_df = materialized_df.withColumn("shares", array_to_vector("shares"))
    kmeans = KMeans(
        k=k, tol=0.0, maxIter=1000, featuresCol="shares", predictionCol="cluster_no"
    )
    fit_tasks = [
        partial(kmeans.fit, features_df, {kmeans.seed: seed}) for seed in range(n_init)
    ]
    models = run_concurrently(features_df.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("shares")
