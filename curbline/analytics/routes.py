"""Route and route graph analytics. A route is a directed (pickup, dropoff) location pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, desc

from curbline.functions.times import seconds_between
from curbline.operators.graphs import page_rank, shortest_paths
from curbline.operators.joins import broadcast_if_small, filter_by_zones
from curbline.operators.percentiles import exact_percentiles
from curbline.operators.ranking import top_k_per_group
from curbline.schemas import LOCATION_COLUMNS
from curbline.storage import materialize

# Trip durations outside this range are treated as meter errors.
VALID_DURATION_RANGE_SECONDS = (60, 10_800)


def _get_route_durations(trips: DataFrame) -> DataFrame:
    return (
        trips.dropna(subset=LOCATION_COLUMNS)
        .withColumn(
            "duration_seconds", seconds_between("pickup_datetime", "dropoff_datetime")
        )
        .filter(col("duration_seconds") > 0)
        .select(
            "service_type", "pickup_datetime", *LOCATION_COLUMNS, "duration_seconds"
        )
    )


def find_busiest_routes(facts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` routes by trip count per service and pickup borough, from ``get_raw_fact_rows``."""
    group_cols = ["service_type", "pickup_borough"]
    route_cols = ["pickup_locationid", "dropoff_locationid"]
    route_counts = (
        facts.groupBy(*group_cols, *LOCATION_COLUMNS)
        .count()
        .toDF(*group_cols, *route_cols, "trips")
    )
    top_routes = top_k_per_group(
        route_counts, group_cols, [desc("trips"), *route_cols], k
    )
    return top_routes.select(*group_cols, "place", *route_cols, "trips")


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations per route."""
    percentiles = {f"p{percentile}_seconds": percentile for percentile in (50, 90, 99)}
    result = exact_percentiles(
        _get_route_durations(trips), LOCATION_COLUMNS, "duration_seconds", percentiles
    )
    return result.withColumnRenamed("row_count", "trips")


def find_duration_outliers(trips: DataFrame, factor: int = 10) -> DataFrame:
    """Return trips whose duration is at least ``factor`` times their route's mean.

    Means are aggregated and joined back, since a window would shuffle a whole route to one task.
    Only routes with an outlier are joined, and the threshold is computed exactly, in whole seconds.
    """
    durations = _get_route_durations(trips)
    duration_col = col("duration_seconds")
    trip_count = count("*")
    total_seconds = F.sum(duration_col)
    threshold = call_function(
        "div", total_seconds.cast("decimal(20,0)") * factor + trip_count - 1, trip_count
    )
    route_stats = (
        durations.groupBy(*LOCATION_COLUMNS)
        .agg(
            trip_count.alias("route_trips"),
            (total_seconds / trip_count).alias("route_mean_seconds"),
            F.max(duration_col).alias("longest"),
            threshold.alias("outlier_from"),
        )
        .filter(col("longest") >= col("outlier_from"))
    )
    return (
        durations.join(broadcast_if_small(route_stats), list(LOCATION_COLUMNS))
        .filter(duration_col >= col("outlier_from"))
        .select(*durations.columns, "route_trips", "route_mean_seconds")
    )


def compute_zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Return each zone's inbound and outbound trip counts and its trip-weighted PageRank score."""
    route_counts = trips.groupBy(*LOCATION_COLUMNS).count().toDF("src", "dst", "weight")
    edges = materialize(filter_by_zones(route_counts, zones, "src", "dst"))
    outbound_counts = edges.groupBy("src").sum("weight").toDF("locationid", "trips_out")
    inbound_counts = edges.groupBy("dst").sum("weight").toDF("locationid", "trips_in")
    return (
        page_rank(zones.select("locationid"), edges, damping)
        .withColumnRenamed("node", "locationid")
        .join(outbound_counts, "locationid", "left")
        .join(inbound_counts, "locationid", "left")
        .select("locationid", "trips_out", "trips_in", "score")
        .fillna(0, ["trips_out", "trips_in"])
    )


def compute_shortest_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the shortest-path time over observed routes and the mean direct time per zone pair."""
    valid_durations = _get_route_durations(trips).filter(
        col("duration_seconds").between(*VALID_DURATION_RANGE_SECONDS)
    )
    mean_durations = (
        valid_durations.groupBy(*LOCATION_COLUMNS)
        .avg("duration_seconds")
        .toDF("src", "dst", "cost")
    )
    edges = materialize(filter_by_zones(mean_durations, zones, "src", "dst"))
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct"), ["src", "dst"], "left")
        .toDF("from_locationid", "to_locationid", "best_seconds", "direct_seconds")
    )
