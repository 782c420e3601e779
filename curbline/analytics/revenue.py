"""Revenue and payment reports. All monetary sums are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, day, desc, isnotnull, when, year

from curbline.functions.codes import payment_description
from curbline.functions.numbers import exact_difference, exact_sum
from curbline.functions.times import month_index, month_start
from curbline.operators.joins import join_zones, filter_known_zones
from curbline.operators.ranking import with_rank


def rank_boroughs_by_revenue_on_day(
    trips: DataFrame, zones: DataFrame, day_of_month: int
) -> DataFrame:
    """Rank pickup boroughs by revenue on ``day_of_month``. Unmatched trips are grouped under null."""
    daily_trips = trips.filter(day("pickup_datetime") == day_of_month)
    borough_revenue = (
        join_zones(daily_trips, zones, "left", pickup="pulocationid")
        .groupBy(col("pickup_borough").alias("borough"))
        .agg(exact_sum("total_amount").alias("sum_total"))
    )
    return with_rank(borough_revenue, [desc("sum_total"), "borough"])


def find_borough_years_above_threshold(
    trips: DataFrame, zones: DataFrame, threshold: int
) -> DataFrame:
    """Return revenue per service, year and known pickup borough where it exceeds ``threshold``."""
    dated_trips = trips.filter(isnotnull("pickup_datetime"))
    return (
        join_zones(dated_trips, filter_known_zones(zones), pickup="pulocationid")
        .groupBy(
            "service_type",
            year("pickup_datetime").alias("pickup_year"),
            col("pickup_borough").alias("borough"),
        )
        .agg(exact_sum("total_amount").alias("sum_total"))
        .filter(col("sum_total") > threshold)
    )


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Break down trips and tips by payment type for each service and month."""
    monthly_trip_count = F.sum(count("*")).over(
        Window.partitionBy("service_type", "trip_month")
    )
    return (
        trips.filter(isnotnull("pickup_datetime"))
        .withColumn("trip_month", month_start("pickup_datetime"))
        .withColumn("payment_type_description", payment_description("payment_type"))
        .groupBy("service_type", "trip_month", "payment_type_description")
        .agg(
            count("*").alias("trips"),
            (count("*") / monthly_trip_count).alias("trip_share"),
            exact_sum("tip_amount").alias("tip_total"),
        )
    )


def compute_revenue_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue per zone with MoM and YoY growth, from ``get_raw_fact_rows`` output.

    Growth is null if the comparison month is missing or its revenue is not positive.
    """
    monthly_revenue = (
        facts.filter(isnotnull("pickup_datetime"))
        .groupBy(
            col("pickup_zone").alias("revenue_zone"),
            "service_type",
            month_start("pickup_datetime").alias("revenue_month"),
        )
        .agg(exact_sum("total_amount").alias("revenue"))
    )
    return monthly_revenue.withColumns(
        {"month_growth": _growth_rate(1), "year_growth": _growth_rate(12)}
    )


def _growth_rate(lag_months: int) -> Column:
    lag_window = (
        Window.partitionBy("revenue_zone", "service_type")
        .orderBy(month_index("revenue_month"))
        .rangeBetween(-lag_months, -lag_months)
    )
    prior_revenue = F.max("revenue").over(lag_window)
    revenue_change = exact_difference(col("revenue"), prior_revenue)
    return when(
        prior_revenue > 0, revenue_change.cast("double") / prior_revenue.cast("double")
    )
