"""Top-down forecast of daily pickups per zone.

Most zones have too few daily trips to estimate their own trend. The citywide total is therefore
forecast from its recent trend and day-of-week seasonality, then allocated by each zone's long-run
share. Single-day spikes are capped first, so that they bias neither the total nor the shares.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from curbline.analytics.demand import count_daily_pickups, fill_missing_dates
from curbline.operators.joins import filter_by_zones
from curbline.storage import materialize

BASELINE_DAYS = 28
TREND_WEEKS = 20
BURST_FACTOR = 5.0

_HALF_LIFE_DAYS = 180
# Pseudocount added to every weekday, so that sparse history cannot give one zero weight.
_WEEKDAY_PRIOR = 20


@dataclass(frozen=True)
class _CityDemandModel:
    """Linear trend of recent weekly totals, with time-decayed trips per weekday (Monday first)."""

    weeks: int
    mean_week: float
    growth_per_week: float
    weekday_weights: list[float]

    def trips_on(self, day: Column, start_date: date) -> Column:
        """Predict citywide pickups for a day on or after ``start_date``, the training cutoff."""
        week_offset = (date_diff(day, lit(start_date)) + 0.5) / 7 + self.weeks / 2
        weekly_trips = greatest(
            week_offset * self.growth_per_week + self.mean_week, lit(0.0)
        )
        weights = [weight + _WEEKDAY_PRIOR for weight in self.weekday_weights]
        return weekly_trips * lit(weights)[weekday(day)] / sum(weights)


def _fit_city_demand(history: DataFrame, weeks: int) -> _CityDemandModel:
    # The week index is centered on the trend window, so a week with no trips, and thus no rows,
    # correctly contributes zero to both sums of the least-squares fit.
    age_days = col("age")
    week_offset = (weeks - 1) / 2 - floor((age_days - 1) / 7)
    recent_trips = when(age_days <= 7 * weeks, col("trips"))
    weekday_columns = [
        when(weekday("pickup_day") == day, col("weight")) for day in range(7)
    ]
    sums = history.agg(
        *map(F.sum, [recent_trips, recent_trips * week_offset, *weekday_columns])
    ).first()
    total_trips, sum_of_products, *weekday_weights = (
        float(total or 0) for total in sums
    )
    sum_of_squares = weeks * (weeks**2 - 1) / 12
    return _CityDemandModel(
        weeks, total_trips / weeks, sum_of_products / sum_of_squares, weekday_weights
    )


def materialize_daily_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Materialize daily pickup counts for the given zones, so the trips are scanned only once."""
    daily_counts = count_daily_pickups(trips.filter(isnotnull("pickup_datetime")))
    return materialize(filter_by_zones(daily_counts, zones, "locationid"))


def forecast_pickups(
    daily_counts: DataFrame,
    zones: DataFrame,
    start_date: date,
    end_date: date,
    trend_weeks: int = TREND_WEEKS,
    burst_factor: float = BURST_FACTOR,
) -> DataFrame:
    """Return predicted and actual pickups per zone and day in a range, training on earlier days.

    A linear trend is fitted to the last ``trend_weeks``. For training, daily counts are capped at
    ``burst_factor`` times the zone's median to limit outliers, such as those from resent records.
    """
    zone_median = median("trips").over(Window.partitionBy("locationid"))
    history = (
        daily_counts.filter(col("pickup_day") < start_date)
        .withColumn("trips", least("trips", zone_median * burst_factor))
        .withColumn("age", date_diff(lit(start_date), "pickup_day"))
        .withColumn("weight", col("trips") * F.pow(0.5, col("age") / _HALF_LIFE_DAYS))
    )
    city_model = _fit_city_demand(history, trend_weeks)
    zone_share = try_divide(F.sum("weight"), lit(sum(city_model.weekday_weights)))
    predicted_trips = city_model.trips_on(col("pickup_day"), start_date) * coalesce(
        "share", lit(0.0)
    )
    return (
        fill_missing_dates(daily_counts, zones, start_date, end_date)
        .join(
            history.groupBy("locationid").agg(zone_share.alias("share")),
            "locationid",
            "left",
        )
        .select("locationid", "pickup_day", "trips", predicted_trips)
        .toDF("locationid", "forecast_day", "actual_trips", "predicted_trips")
    )


def evaluate_forecast(
    forecast: DataFrame, daily_counts: DataFrame, start_date: date
) -> DataFrame:
    """Return one row with the sum of squared errors of the forecast and of a baseline.

    The baseline predicts each zone's recent daily mean.
    """
    in_baseline_period = col("pickup_day").between(
        start_date - timedelta(BASELINE_DAYS), start_date - timedelta(1)
    )
    daily_mean = (F.sum("trips") / BASELINE_DAYS).alias("daily_mean")
    baseline = (
        daily_counts.filter(in_baseline_period).groupBy("locationid").agg(daily_mean)
    )
    actual = col("actual_trips")
    return forecast.join(baseline, "locationid", "left").agg(
        F.sum((actual - col("predicted_trips")) ** 2).alias("model_error"),
        F.sum((actual - coalesce("daily_mean", lit(0.0))) ** 2).alias("baseline_error"),
    )
