"""Predefined report queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import (
    bases,
    demand,
    questions,
    revenue,
    routes,
    series,
    sketches,
)
from curbline.operators.joins import union_all
from curbline.plans.facts import get_raw_fact_rows
from curbline.schemas import FHV, GREEN, SERVICES, TAXIS, YELLOW
from curbline.sinks.warehouse import Warehouse
from curbline.sources.tables import read_table, read_trips, read_zones


def stray_month_trips(spark: SparkSession, data_dir: str, day: int = 18) -> DataFrame:
    """Find green trips on a day of the month whose pickup month differs from their file month."""
    return questions.find_trips_outside_file_month(
        read_table(spark, data_dir, GREEN.table), GREEN, day
    )


def same_day_trip_count(spark: SparkSession, data_dir: str, day: int = 18) -> DataFrame:
    """Count the green trips that start and end on the given day of the month."""
    return questions.count_same_day_trips(read_trips(spark, data_dir, GREEN), day)


def longest_distance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup date of the green trips with the maximum distance."""
    return questions.find_max_distance_trips(read_trips(spark, data_dir, GREEN))


def borough_revenue(spark: SparkSession, data_dir: str, day: int = 18) -> DataFrame:
    """Rank pickup boroughs by green taxi revenue on the given day of the month."""
    trips = read_trips(spark, data_dir, GREEN)
    return revenue.rank_boroughs_by_revenue_on_day(
        trips, read_zones(spark, data_dir), day
    )


def boroughs_over_threshold(
    spark: SparkSession, data_dir: str, threshold: int = 50_000
) -> DataFrame:
    """List the known pickup boroughs whose annual revenue exceeds a threshold."""
    trips = read_trips(spark, data_dir, *TAXIS)
    return revenue.find_borough_years_above_threshold(
        trips, read_zones(spark, data_dir), threshold
    )


def max_tip_by_dropoff(
    spark: SparkSession, data_dir: str, pickup_zone: str = "Larkmoor Quay"
) -> DataFrame:
    """Rank dropoff zones by the maximum tip on green trips from the given pickup zone."""
    trips = read_trips(spark, data_dir, GREEN)
    return questions.rank_dropoff_zones_by_max_tip(
        trips, read_zones(spark, data_dir), pickup_zone
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the green trips with a fare of zero."""
    return questions.count_zero_fares(read_table(spark, data_dir, GREEN.table))


def pickup_locations_in_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 6, 1),
    last: date = date(2022, 6, 30),
) -> DataFrame:
    """List the distinct green pickup locations in a date range."""
    return questions.get_distinct_pickup_locations(
        read_trips(spark, data_dir, GREEN), first, last
    )


def trips_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2019, 10, 15)
) -> DataFrame:
    """Register the for-hire trips as a temp view and count pickups on the given date."""
    view_name = "fhv_trips_data"
    read_table(spark, data_dir, FHV.table).createOrReplaceTempView(view_name)
    return questions.count_on_date_in_view(spark, view_name, day)


def longest_fhv_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the top ``k`` for-hire trips by duration."""
    return questions.rank_trips_by_duration(
        read_table(spark, data_dir, FHV.table).drop("file_month"), k
    )


def least_frequent_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least frequent pickup zone among those with at least one for-hire trip."""
    trips = read_table(spark, data_dir, FHV.table)
    return questions.find_least_frequent_pickup_zones(
        trips, read_zones(spark, data_dir)
    )


def daily_longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest trip by distance per taxi service and day."""
    trips = read_trips(spark, data_dir, *TAXIS)
    return questions.find_max_distance_trip_per_day(trips, read_zones(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down trips and tips by payment type for each month and service."""
    return revenue.compute_payment_mix(read_trips(spark, data_dir, *TAXIS))


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per zone."""
    facts = get_raw_fact_rows(
        read_trips(spark, data_dir, *TAXIS), read_zones(spark, data_dir)
    )
    return revenue.compute_revenue_growth(facts)


def zone_service_share(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Compare green, yellow and for-hire pickup counts per zone for a year."""
    trips = read_trips(spark, data_dir, *SERVICES)
    return demand.compute_service_shares(trips, read_zones(spark, data_dir), year)


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by weekday and hour for each borough and service."""
    trips = read_trips(spark, data_dir, *SERVICES)
    return demand.build_weekly_profile(trips, read_zones(spark, data_dir))


def rolling_daily_trips(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 1, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Return zero-filled daily taxi pickup counts per zone with a seven-day moving average."""
    trips = read_trips(spark, data_dir, *TAXIS)
    return demand.compute_rolling_pickups(
        trips, read_zones(spark, data_dir), first, last
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per service and day."""
    return demand.compute_peak_concurrent_trips(read_trips(spark, data_dir, *SERVICES))


def top_routes_per_borough(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the top ``k`` routes by trip count per pickup borough and taxi service."""
    trips = read_trips(spark, data_dir, *TAXIS)
    facts = get_raw_fact_rows(
        trips, read_zones(spark, data_dir), through="dolocationid"
    )
    return routes.find_busiest_routes(facts, k)


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations per route across all services."""
    return routes.compute_duration_percentiles(read_trips(spark, data_dir, *SERVICES))


def trip_duration_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """List the taxi trips whose duration is at least ``factor`` times their route's mean."""
    return routes.find_duration_outliers(read_trips(spark, data_dir, *TAXIS), factor)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the route graph, weighted by trip count."""
    return routes.compute_zone_pagerank(
        read_trips(spark, data_dir, *SERVICES), read_zones(spark, data_dir)
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shortest travel times between all zones, including pairs with no direct trips."""
    return routes.compute_shortest_travel_times(
        read_trips(spark, data_dir, *SERVICES), read_zones(spark, data_dir)
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly activity per dispatching base."""
    return bases.aggregate_monthly_activity(read_table(spark, data_dir, FHV.table))


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases that share vehicles into connected components."""
    return bases.find_affiliation_groups(read_table(spark, data_dir, FHV.table))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly HyperLogLog sketches and estimate distinct routes and trip keys from them."""
    monthly_sketches = union_all(
        sketches.build_monthly_sketches(read_trips(spark, data_dir, service), service)
        for service in SERVICES
    )
    stored_sketches = Warehouse.for_run(spark, "sketches").replace_table(
        "monthly_sketches", monthly_sketches
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares per service, borough and year."""
    return sketches.estimate_fare_quantiles(
        read_trips(spark, data_dir, *TAXIS), read_zones(spark, data_dir)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes using bounded memory."""
    return sketches.find_frequent_routes(read_trips(spark, data_dir, *SERVICES))


def square_root_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the square roots of 1 to n, for n = 5, 13 and the yellow trip count."""
    return series.sum_square_roots(
        spark, [5, 13, read_table(spark, data_dir, YELLOW.table).count()]
    )
