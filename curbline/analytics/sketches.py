"""Approximate aggregations that use a single scan and shuffle only fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    when,
    xxhash64,
    year,
)

from curbline.functions.numbers import finite_or_null
from curbline.operators.joins import join_zones, filter_known_zones, union_all
from curbline.schemas import FHV, LOCATION_COLUMNS, Service
from curbline.session import core_count

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
_FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
# Tracking this many routes bounds each count's error to 0.04% of the total trip count.
_MAX_TRACKED_ROUTES = 10_000


def _sketch_distinct_pairs(first_col: str, second_col: str) -> Column:
    pair_hash = when(
        isnotnull(first_col) & isnotnull(second_col), xxhash64(first_col, second_col)
    )
    return hll_sketch_agg(pair_hash, _HLL_PRECISION)


def build_monthly_sketches(trips: DataFrame, service: Service) -> DataFrame:
    """Return a service's row count and HyperLogLog sketches of routes and trip keys per file month."""
    operator_col = "dispatching_base_num" if service == FHV else "vendorid"
    return trips.groupBy("service_type", "file_month").agg(
        count("*").alias("row_count"),
        _sketch_distinct_pairs(*LOCATION_COLUMNS).alias("routes"),
        _sketch_distinct_pairs("pickup_datetime", operator_col).alias("trip_keys"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``build_monthly_sketches``, adding service totals with a null month."""
    sketch_cols = ("routes", "trip_keys")
    service_totals = sketches.groupBy("service_type").agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(col_name).alias(col_name) for col_name in sketch_cols),
    )
    estimates = {col_name: hll_sketch_estimate(col_name) for col_name in sketch_cols}
    return union_all([sketches, service_totals]).withColumns(estimates)


def estimate_fare_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of positive fares per service, known pickup borough and year."""
    paid_trips = trips.filter(
        isnotnull("pickup_datetime") & (finite_or_null("fare_amount") > 0)
    )
    quantiles = percentile_approx(
        "fare_amount", list(_FARE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_zones(paid_trips, filter_known_zones(zones), pickup="pulocationid")
        .groupBy(
            "service_type",
            col("pickup_borough").alias("borough"),
            year("pickup_datetime").alias("pickup_year"),
        )
        .agg(
            count("*").alias("trips"),
            *(
                quantiles[index].alias(col_name)
                for index, col_name in enumerate(_FARE_QUANTILES)
            ),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes whose estimated count is at least ``min_share`` of trips with non-null locations.

    The default returns every route with at least 0.2% of trips and none with less than 0.1%.
    Partial sketches are merged in two stages so that no single task has to read them all.
    """
    # At most 1 / min_share routes can meet the threshold; doubling allows for estimation error.
    num_candidates = math.ceil(2 / min_share)
    max_tracked = lit(_MAX_TRACKED_ROUTES)
    partial_sketch = call_function(
        "approx_top_k_accumulate", concat_ws(">", *LOCATION_COLUMNS), max_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "summary", max_tracked)
    top_routes = call_function(
        "approx_top_k_estimate", merged_sketch, lit(num_candidates)
    )
    location_ids = split("route", ">").cast("array<bigint>")
    return (
        trips.dropna(subset=LOCATION_COLUMNS)
        .withColumn(
            "merging_task", spark_partition_id() % core_count(trips.sparkSession)
        )
        .groupBy("merging_task")
        .agg(partial_sketch.alias("summary"), count("*").alias("trips"))
        # Group by a constant key: a global aggregate would also merge empty partitions and fail.
        .groupBy(lit("all"))
        .agg(top_routes.alias("routes"), F.sum("trips").alias("total_trips"))
        .select(inline("routes").alias("route", "estimated_trips"), "total_trips")
        .filter(col("estimated_trips") >= col("total_trips") * min_share)
        .select(location_ids[0], location_ids[1], "estimated_trips", "total_trips")
        .toDF(*LOCATION_COLUMNS, "estimated_trips", "total_trips")
    )
