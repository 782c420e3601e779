"""Common queries over raw trips. Input rows are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    day,
    desc,
    isnotnull,
    lit,
    month,
)

from curbline.functions.numbers import finite_or_null, is_finite
from curbline.functions.times import day_of, hours_between, on_dates, seconds_between
from curbline.operators.joins import join_zones, filter_by_zones
from curbline.operators.ranking import deduplicate_by_key, rows_at_max, top_k, with_rank
from curbline.schemas import PARTITION_DATE, LOCATION_COLUMNS, Service
from curbline.sources.tables import normalize_trips

_COUNT_ON_DATE = """
SELECT :day AS pickup_date, count(*) AS trips
FROM IDENTIFIER(:view)
WHERE pickup_datetime >= CAST(:day AS TIMESTAMP_NTZ)
  AND pickup_datetime < CAST(date_add(:day, 1) AS TIMESTAMP_NTZ)
"""


def filter_by_pickup_date(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return trips picked up between ``start_date`` and ``end_date``, inclusive.

    Partition pruning requires a predicate on the partition column, so a table that is partitioned
    by pickup date is filtered on that column.
    """
    if PARTITION_DATE in trips.columns:
        return trips.filter(col(PARTITION_DATE).between(start_date, end_date))
    return trips.filter(on_dates("pickup_datetime", start_date, end_date))


def find_trips_outside_file_month(
    raw_trips: DataFrame, service: Service, day_of_month: int
) -> DataFrame:
    """Return raw trips on ``day_of_month`` whose pickup month and file month differ, ignoring year."""
    pickup_col = service.pickup_column
    return raw_trips.filter(
        (day(pickup_col) == day_of_month) & (month(pickup_col) != month("file_month"))
    )


def count_same_day_trips(trips: DataFrame, day_of_month: int) -> DataFrame:
    """Count trips that start and end on ``day_of_month``, in any month."""
    is_on_day = (day("pickup_datetime") == day_of_month) & (
        day("dropoff_datetime") == day_of_month
    )
    return trips.filter(is_on_day).agg(count("*").alias("trips"))


def count_zero_fares(trips: DataFrame) -> DataFrame:
    """Count trips with a fare of exactly zero."""
    return trips.filter(col("fare_amount") == 0).agg(count("*").alias("zero_fares"))


def count_on_date(trips: DataFrame, pickup_date: date) -> DataFrame:
    """Count trips that start on ``pickup_date``."""
    daily_trips = filter_by_pickup_date(trips, pickup_date, pickup_date)
    return daily_trips.agg(
        lit(pickup_date).alias("pickup_date"), count("*").alias("trips")
    )


def count_on_date_in_view(
    spark: SparkSession, view_name: str, pickup_date: date
) -> DataFrame:
    """Run the parameterized SQL equivalent of ``count_on_date`` on a registered view or table."""
    return spark.sql(_COUNT_ON_DATE, args={"view": view_name, "day": pickup_date})


def get_distinct_pickup_locations(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the distinct pickup location IDs, including null, for a pickup date range."""
    return (
        filter_by_pickup_date(trips, start_date, end_date)
        .select("pulocationid")
        .distinct()
    )


def compute_reconciliation_counts(
    raw_trips: DataFrame, service: Service, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of counts that must match across all storage layouts of the same raw trips."""
    range_location_count = get_distinct_pickup_locations(
        normalize_trips(raw_trips, service), start_date, end_date
    ).agg(count("pulocationid"))
    return raw_trips.agg(
        count("*").alias("row_count"),
        count_distinct("pulocationid").alias("distinct_pickups"),
        count_if(col("fare_amount") == 0).alias("zero_fares"),
    ).withColumn("range_distinct_pickups", range_location_count.scalar())


def _filter_valid_distances(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(is_finite("trip_distance"))
    return valid_trips.withColumn("pickup_day", day_of("pickup_datetime"))


def find_max_distance_trips(trips: DataFrame) -> DataFrame:
    """Return the pickup date and distance of every trip tied for the maximum distance."""
    return rows_at_max(
        _filter_valid_distances(trips).select("pickup_day", "trip_distance"),
        "trip_distance",
    )


def find_max_distance_trip_per_day(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the longest trip per service and day, with zone names. Break ties by earliest pickup."""
    longest_trips = deduplicate_by_key(
        _filter_valid_distances(trips).filter(isnotnull("pickup_datetime")),
        ["pickup_day", "service_type"],
        [desc("trip_distance"), "pickup_datetime", *LOCATION_COLUMNS],
    )
    trips_with_zones = join_zones(
        longest_trips, zones, "left", pickup="pulocationid", dropoff="dolocationid"
    )
    trip_cols = ("service_type", "pickup_day", "pickup_datetime", "trip_distance")
    return trips_with_zones.select(*trip_cols, "pickup_zone", "dropoff_zone")


def rank_trips_by_duration(trips: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` trips by duration, ranked from 1. Break ties by all columns, in order."""
    timestamp_cols = ["pickup_datetime", "dropoff_datetime"]
    durations = trips.dropna(subset=timestamp_cols).withColumn(
        "duration_seconds", seconds_between(*timestamp_cols)
    )
    order_by = [desc("duration_seconds"), *trips.columns]
    ranked_trips = with_rank(top_k(durations, order_by, k), order_by)
    return ranked_trips.select(
        "place",
        *durations.columns,
        hours_between(*timestamp_cols).alias("duration_hours")
    )


def rank_dropoff_zones_by_max_tip(
    trips: DataFrame, zones: DataFrame, pickup_zone: str
) -> DataFrame:
    """Rank dropoff zones by the maximum tip on trips from the zone named ``pickup_zone``."""
    outbound_trips = filter_by_zones(
        trips, zones.filter(col("zone") == pickup_zone), "pulocationid"
    )
    max_tips = (
        join_zones(outbound_trips, zones, "left", dropoff="dolocationid")
        .groupBy("dropoff_zone")
        .agg(F.max(finite_or_null("tip_amount")).alias("max_tip"))
    )
    return with_rank(max_tips, [desc("max_tip"), "dropoff_zone"])


def find_least_frequent_pickup_zones(
    trips: DataFrame, zones: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` zone names with the fewest pickups, excluding zones with none."""
    zone_counts = (
        join_zones(trips, zones, "left", pickup="pulocationid")
        .groupBy("pickup_zone")
        .agg(count("*").alias("trips_num"))
    )
    return top_k(zone_counts, ["trips_num", "pickup_zone"], k)
