"""ML jobs over the tables in a data directory. Each predictive model logs its holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.functions.times import midnight
from curbline.learning import clusters, forecast, trip_models
from curbline.schemas import SERVICES, YELLOW
from curbline.sources.tables import read_trips, read_zones
from curbline.storage import materialize

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2020, 1, 1)


def _split_train_test(trips: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("pickup_datetime") < midnight(day)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def trip_duration_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Fit yellow trip duration on route, distance and time of day, and predict the holdout set."""
    trips = trip_models.prepare_duration_dataset(read_trips(spark, data_dir, YELLOW))
    train_df, test_df = _split_train_test(trips, held_out_from)
    predictions = materialize(
        trip_models.fit(trip_models.build_duration_model(), train_df).predict(test_df)
    )
    log.info(
        "Mean absolute error: %s.",
        trip_models.evaluate_duration_predictions(predictions, train_df).first(),
    )
    return predictions


def tip_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HOLDOUT_START_DATE,
    flat_above_fare: float = trip_models.FARE_CAP,
) -> DataFrame:
    """Fit a tip probability model on yellow trips paid by card, and score the holdout set."""
    trips = trip_models.prepare_tip_dataset(read_trips(spark, data_dir, YELLOW))
    train_df, test_df = _split_train_test(trips, held_out_from)
    model = trip_models.fit(trip_models.build_tip_model(flat_above_fare), train_df)
    predictions = materialize(model.predict(test_df))
    log.info("Ranking quality: %s.", trip_models.compute_auc(predictions).first())
    return predictions


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 12, 1),
    last: date = date(2020, 12, 31),
    trend_weeks: int = forecast.TREND_WEEKS,
    burst_factor: float = forecast.BURST_FACTOR,
) -> DataFrame:
    """Forecast a month of daily yellow pickups for every zone from its history."""
    zones = read_zones(spark, data_dir)
    daily_counts = forecast.materialize_daily_pickups(
        read_trips(spark, data_dir, YELLOW), zones
    )
    predictions = materialize(
        forecast.forecast_pickups(
            daily_counts, zones, first, last, trend_weeks, burst_factor
        )
    )
    errors = forecast.evaluate_forecast(predictions, daily_counts, first)
    log.info("Summed squared error: %s.", errors.first())
    return predictions


def zone_demand_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster zones by their hourly demand profile."""
    trips = read_trips(spark, data_dir, *SERVICES)
    zones = read_zones(spark, data_dir)
    return clusters.cluster_profiles(clusters.build_hourly_profiles(trips, zones), k)
