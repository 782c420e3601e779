"""Pickup demand by location and time.

Trips are aggregated first. Date spines, gap filling and window functions are applied to the
aggregates, whose size depends on the number of zones and days rather than the number of trips.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    hour,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    weekday,
    when,
)

from curbline.functions.times import day_of, in_year, on_dates
from curbline.operators.intervals import daily_peak_overlap
from curbline.operators.joins import join_zones, filter_known_zones
from curbline.schemas import FHV, GREEN, SERVICES, YELLOW

MAX_TRIP_DURATION = timedelta(hours=24)

_HOURS_PER_WEEK = 7 * 24


def compute_service_shares(trips: DataFrame, zones: DataFrame, year: int) -> DataFrame:
    """Return each zone's pickup counts by service, for-hire share and top service for a year."""
    count_col_names = {service: f"{service.name}_trips" for service in SERVICES}
    count_exprs = [
        count_if(col("service_type") == service.label).alias(col_name)
        for service, col_name in count_col_names.items()
    ]
    max_count = greatest(*count_col_names.values())
    top_labels = [
        when(max_count == col(count_col_names[service]), service.label)
        for service in (FHV, GREEN, YELLOW)
    ]
    zone_stats = (
        trips.filter(in_year("pickup_datetime", year))
        .groupBy(col("pulocationid").alias("locationid"))
        .agg(*count_exprs, count("*").alias("total"))
        .withColumn("fhv_share", col(count_col_names[FHV]) / col("total"))
        .withColumn("leading_service", coalesce(*top_labels))
        .drop("total")
    )
    zone_lookup = zones.select("locationid", "borough", "zone")
    return zone_lookup.join(zone_stats, "locationid", "left").fillna(
        0, list(count_col_names.values())
    )


def build_weekly_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups for all 168 hours of the week per service and known borough. Monday is day 1."""
    dated_trips = trips.filter(isnotnull("pickup_datetime"))
    hour_of_week = weekday("pickup_datetime") * 24 + hour("pickup_datetime")
    profiles = (
        join_zones(dated_trips, filter_known_zones(zones), pickup="pulocationid")
        .groupBy("service_type", "pickup_borough", hour_of_week.alias("slot"))
        .count()
        .groupBy("service_type", "pickup_borough")
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
            F.sum("count").alias("total"),
        )
    )
    all_slots = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    slot = col("slot")
    pickup_count = coalesce(col("by_slot")[slot], lit(0))
    return profiles.withColumn("slot", all_slots).select(
        "service_type",
        col("pickup_borough").alias("borough"),
        ((slot / 24).cast("int") + 1).alias("weekday_no"),
        (slot % 24).alias("hour_no"),
        pickup_count.alias("trips"),
        (pickup_count / col("total")).alias("trip_share"),
    )


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per ``locationid`` and ``pickup_day``. Days without pickups are omitted."""
    daily_counts = trips.groupBy("pulocationid", day_of("pickup_datetime")).count()
    return daily_counts.toDF("locationid", "pickup_day", "trips")


def fill_missing_dates(
    daily_counts: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Zero-fill the output of ``count_daily_pickups`` for every zone and date in a range."""
    all_dates = explode(sequence(lit(start_date), lit(end_date)))
    date_spine = zones.select("locationid", all_dates.alias("pickup_day"))
    return date_spine.join(daily_counts, ["locationid", "pickup_day"], "left").fillna(
        0, "trips"
    )


def compute_rolling_pickups(
    trips: DataFrame,
    zones: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int = 7,
) -> DataFrame:
    """Return zero-filled daily pickup counts per zone with a trailing moving average."""
    lookback_start = start_date - timedelta(days=window_days - 1)
    daily_counts = count_daily_pickups(
        trips.filter(on_dates("pickup_datetime", lookback_start, end_date))
    )
    rolling_window = (
        Window.partitionBy("locationid")
        .orderBy("pickup_day")
        .rowsBetween(1 - window_days, 0)
    )
    return (
        fill_missing_dates(daily_counts, zones, lookback_start, end_date)
        .withColumn(
            f"mean_{window_days}_days",
            F.sum("trips").over(rolling_window) / window_days,
        )
        .filter(col("pickup_day") >= start_date)
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count per service and day, excluding trips over 24 hours."""
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    valid_trips = trips.filter(
        (dropoff > pickup) & (dropoff - pickup <= MAX_TRIP_DURATION)
    )
    peaks = daily_peak_overlap(
        valid_trips, "service_type", "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "pickup_day", "peak": "peak_trips"})
