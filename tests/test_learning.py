"""Tests for the ML models, evaluated on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from curbline.learning import clusters, forecast, queries, trip_models
from curbline.operators.joins import union_all
from curbline.schemas import LOCATION_COLUMNS, YELLOW
from curbline.sources.sql import ALL_TRIPS
from curbline.sources.tables import read_trips, read_zones
from tests.support import assert_rows_equal, connect_duckdb, get_data_dir, create_df


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_duration_model_outperforms_median_baseline(spark, size):
    [(median, holdout_count)] = connect_duckdb(get_data_dir(size)).sql(f"""
        SELECT median(seconds) FILTER (year(pickup_datetime) < 2020),
               count(*) FILTER (year(pickup_datetime) >= 2020)
        FROM ({ALL_TRIPS}) WHERE service_type = 'Yellow' AND seconds BETWEEN 60 AND 10800
                             AND trip_distance > 0 AND trip_distance <= 100
    """).fetchall()
    predictions = queries.trip_duration_model(spark, get_data_dir(size)).toPandas()
    assert len(predictions) == holdout_count
    mae = (
        (predictions.actual_seconds - predictions.predicted_seconds)
        .abs()
        .mean(skipna=False)
    )
    assert mae <= 0.55 * (predictions.actual_seconds - median).abs().mean()


@pytest.mark.parametrize(("size", "least"), [("sf0.001", 0.55), ("sf0.01", 0.70)])
def test_tip_model_meets_minimum_auc(spark, size, least):
    scored_df = queries.tip_likelihood_model(spark, get_data_dir(size))
    trips = scored_df.toPandas()
    tipped, untipped = (
        trips.tip_probability[trips.tipped == label].values for label in (True, False)
    )
    pairwise_auc = (np.sign(np.subtract.outer(tipped, untipped)).mean() + 1) / 2
    assert pairwise_auc >= least
    assert trip_models.compute_auc(scored_df).first().auc == pytest.approx(
        pairwise_auc, abs=1e-3
    )


def test_tip_model_meets_minimum_auc_with_shifted_zone_ids(spark):
    shifted_ids = {column: col(column) + 20_000 for column in LOCATION_COLUMNS}
    trips = read_trips(spark, get_data_dir("sf0.01"), YELLOW).withColumns(shifted_ids)
    trips = trip_models.prepare_tip_dataset(trips)
    is_train = year("pickup_datetime") < 2020
    model = trip_models.fit(trip_models.build_tip_model(), trips.where(is_train))
    assert (
        trip_models.compute_auc(model.predict(trips.where(~is_train))).first().auc
        >= 0.70
    )


@pytest.mark.parametrize(
    "held_out_from", [date(2020, 1, 1), date(2009, 1, 1), date(2000, 1, 1)]
)
def test_edge_case_predictions_stay_in_range_with_little_training_data(
    spark, awkward_dir, held_out_from
):
    duration_predictions = queries.trip_duration_model(
        spark, awkward_dir, held_out_from
    ).collect()
    assert duration_predictions
    assert all(0 < trip.predicted_seconds < np.inf for trip in duration_predictions)
    tip_predictions = queries.tip_likelihood_model(
        spark, awkward_dir, held_out_from
    ).collect()
    assert tip_predictions
    assert all(0 <= trip.tip_probability <= 1 for trip in tip_predictions)


@pytest.mark.parametrize(
    ("size", "most"), [("sf0.001", 1.05), ("sf0.01", 1.05), ("sf0.1", 1.0)]
)
def test_forecast_error_is_within_tolerance_of_trailing_mean_baseline(
    spark, size, most
):
    trailing_means = connect_duckdb(get_data_dir(size)).sql("""
        SELECT pulocationid, count(*) / 28 FROM yellow_tripdata
        WHERE tpep_pickup_datetime::DATE BETWEEN '2020-11-03' AND '2020-11-30' GROUP BY ALL
    """).fetchall()
    predictions = queries.zone_demand_forecast(spark, get_data_dir(size)).toPandas()
    baseline = predictions.locationid.map(dict(trailing_means)).fillna(0)
    assert len(predictions) == 31 * read_zones(spark, get_data_dir(size)).count()
    assert (predictions.predicted_trips >= 0).all()
    squared_error = (
        (predictions.actual_trips - predictions.predicted_trips) ** 2
    ).sum()
    assert squared_error < most * ((predictions.actual_trips - baseline) ** 2).sum()


def test_forecast_does_not_leak_future_data(spark):
    data_dir = get_data_dir("sf0.001")
    start_date = date(2019, 9, 1)
    end_date = date(2019, 9, 7)
    zones = read_zones(spark, data_dir)
    counts = forecast.materialize_daily_pickups(
        read_trips(spark, data_dir, YELLOW), zones
    )
    with_future_df, without_future_df = (
        forecast.forecast_pickups(history, zones, start_date, end_date).drop(
            "actual_trips"
        )
        for history in (counts, counts.where(col("pickup_day") < start_date))
    )
    assert_rows_equal(with_future_df, without_future_df.collect())


def test_forecast_is_robust_to_spike_of_duplicate_trips(spark):
    data_dir = get_data_dir("sf0.01")
    start_date = date(2019, 9, 1)
    end_date = date(2019, 9, 7)
    trips = read_trips(spark, data_dir, YELLOW)
    zones = read_zones(spark, data_dir)
    duplicates = [(1, "2019-08-30 10:00:00")] * (trips.count() // 2)
    spike_df = create_df(
        spark, "pulocationid bigint, pickup_datetime timestamp_ntz", duplicates
    )

    def forecast_total(history):
        df = forecast.forecast_pickups(
            forecast.materialize_daily_pickups(history, zones),
            zones,
            start_date,
            end_date,
        )
        return df.agg(F.sum("predicted_trips")).first()[0]

    assert forecast_total(union_all([trips, spike_df])) == pytest.approx(
        forecast_total(trips), rel=0.02
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, size):
    histograms = connect_duckdb(get_data_dir(size)).sql(f"""
        SELECT locationid, histogram(hour(pickup_datetime))
        FROM ({ALL_TRIPS}) JOIN zone_lookup ON pulocationid = locationid
        GROUP BY ALL HAVING count(pickup_datetime) >= 24 ORDER BY locationid
    """).fetchall()
    hourly_counts = np.array(
        [[by_hour.get(hour, 0) for hour in range(24)] for _, by_hour in histograms]
    )
    zones = (
        queries.zone_demand_clusters(spark, get_data_dir(size))
        .orderBy("locationid")
        .toPandas()
    )
    assert list(zones.trips) == list(hourly_counts.sum(axis=1))
    assert list(zones.peak_hour) == list(hourly_counts.argmax(axis=1))
    assert set(zones.cluster_no) == {0, 1, 2, 3}

    shares = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    centroids = np.array([shares[zones.cluster_no == n].mean(axis=0) for n in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(zones.cluster_no)
    assert (
        distances.min(axis=1).sum() <= 0.6 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_cluster_count_is_capped_by_distinct_hourly_profiles(
    spark, awkward_dir, shapes
):
    rows = [(zone, f"2019-01-01 0{zone % shapes}:00:00") for zone in range(1, 8)] * 24
    trips = create_df(spark, "pulocationid bigint, pickup_datetime timestamp_ntz", rows)
    profiles = clusters.build_hourly_profiles(trips, read_zones(spark, awkward_dir))
    clustered = clusters.cluster_profiles(profiles).collect()
    assert len({(zone.peak_hour, zone.cluster_no) for zone in clustered}) == shapes
    assert len({zone.cluster_no for zone in clustered}) == shapes
