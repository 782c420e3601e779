"""Tests for warehouse model publishing, selection, data tests and incremental refresh."""

import json
import logging
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import rand

from curbline.plans import build, queries
from curbline.plans.facts import get_raw_fact_rows
from curbline.plans.marts import REVENUE_MART, RevenueMart, zone_revenue_by_month
from curbline.plans.sql import FACT_TRIPS, MONTHLY_ZONE_REVENUE
from curbline.plans.staging import stage_taxi_trips
from curbline.plans.stored_views import store_staging_view
from curbline.schemas import GREEN, GREEN_TRIP_SCHEMA, SERVICES, TAXIS
from curbline.sources.tables import normalize_trips, read_table, read_trips, read_zones
from tests.support import assert_matches_sql, assert_rows_equal, get_data_dir, create_df


@pytest.fixture
def raw(spark, awkward_dir):
    return partial(read_table, spark, awkward_dir)


def test_staging_deduplication_is_independent_of_row_order(spark, awkward_dir):
    trips = read_trips(spark, awkward_dir, *TAXIS)
    shuffled_df = (
        trips.union(trips).repartition(5, rand(1)).sortWithinPartitions(rand(2))
    )
    assert_rows_equal(stage_taxi_trips(shuffled_df), stage_taxi_trips(trips).collect())


def test_staging_casts_string_columns_and_nulls_non_numeric_values(spark):
    columns = [
        "VendorID",
        "lpep_pickup_datetime",
        "RatecodeID",
        "payment_type",
        "fare_amount",
    ]
    rows = [
        ("1.0", "2019-01-01 10:00:00", "x", "2", "7.25"),
        ("x", None, "1", "1", "1"),
    ]
    staged_df = stage_taxi_trips(
        normalize_trips(create_df(spark, dict.fromkeys(columns, "string"), rows), GREEN)
    )
    assert_rows_equal(
        staged_df.select(
            "tripid", "ratecodeid", "payment_type_description", "fare_amount"
        ),
        [("2019-01-01 10:00:00|1", None, "Cash", Decimal("7.25"))],
    )


def test_rebuild_publishes_same_views_and_tables(
    spark, awkward_dir, warehouse, raw, caplog
):
    for _ in range(2):
        result = build.build_models(warehouse, raw)
    assert_matches_sql(warehouse.table("fact_trips"), awkward_dir, FACT_TRIPS)
    assert_matches_sql(warehouse.table(REVENUE_MART), awkward_dir, MONTHLY_ZONE_REVENUE)
    assert all(
        spark.catalog.getTable(model.name).isTemporary for model in build.STAGING_MODELS
    )
    assert warehouse.table(build.TEST_RESULTS).count() == 13
    assert not result.passed
    errors = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.ERROR
    ]
    assert any(
        "relationships on stg_green_tripdata.dropoff_locationid" in line
        for line in errors
    )


@pytest.mark.parametrize(
    ("service", "model"), list(zip(SERVICES, build.STAGING_MODELS))
)
def test_persistent_view_returns_staged_rows_in_new_session(
    spark, warehouse, raw, service, model
):
    warehouse.replace_table(service.table, raw(service.table))
    for _ in range(2):
        name = store_staging_view(
            warehouse, service, warehouse.qualified(service.table)
        )
    view_df = spark.newSession().table(warehouse.qualified(name))
    staged_df = build.publish_view(model, raw)
    assert (name, view_df.dtypes) == (model.name, staged_df.dtypes)
    assert_rows_equal(view_df, staged_df.collect())


def test_selecting_model_builds_upstream_dependencies_first(warehouse, raw):
    result = build.build_models(warehouse, raw, select=["fact_fhv_trips"])
    expected = ["taxi_zone_lookup", "stg_fhv_tripdata", "dim_zones", "fact_fhv_trips"]
    assert list(result.models) == expected
    assert result.passed
    with pytest.raises(ValueError, match="no_such_model"):
        build.build_models(warehouse, raw, select=["no_such_model"])


def test_publish_view_limits_rows_in_test_run(spark):
    read_raw = partial(read_table, spark, get_data_dir("sf0.001"))
    all_rows = build.publish_view(build.STAGED_GREEN, read_raw).collect()
    build.publish_view(build.STAGED_GREEN, read_raw, test_run=True)
    limited_rows = spark.table(build.STAGED_GREEN.name).collect()
    assert len(limited_rows) == 100
    assert set(limited_rows) < set(all_rows)


def test_failing_rows_match_reported_failure_counts(spark, awkward_dir):
    failures = queries.model_test_failures(spark, awkward_dir).collect()
    for result in queries.model_test_report(spark, awkward_dir).collect():
        values = [row.failing_value for row in failures if row[:3] == result[:3]]
        counts_distinct = result.test_name in ("unique", "accepted_values")
        assert len(set(values) if counts_distinct else values) == result.failures
    for row in failures:
        assert str(json.loads(row.failing_row).get(row.column_name)) == str(
            row.failing_value
        )


def test_refresh_deletes_stale_groups_and_preserves_unaffected_months(
    spark, awkward_dir, warehouse
):
    def create_trips(*rows):
        columns = (
            "vendorid",
            GREEN.pickup_column,
            "ratecodeid",
            "pulocationid",
            "dolocationid",
        )
        return normalize_trips(
            create_df(
                spark, GREEN_TRIP_SCHEMA, [dict(zip(columns, row)) for row in rows]
            ),
            GREEN,
        )

    zones = read_zones(spark, awkward_dir)
    mart = RevenueMart(warehouse)
    existing_df = create_trips((1, "2019-01-05", 1, 1, 1), (1, "2019-02-05", 2, 1, 1))
    # Deduplication prefers the lower rate code, moving February's only trip to an unknown zone.
    incoming_df = create_trips((1, "2019-02-05", 1, 99, 1), (1, None, 1, 1, 1))
    mart.rebuild(existing_df, zones)
    january_files = mart.table.read({"Green_2019_1"}).inputFiles()
    for _ in range(2):
        mart.refresh(existing_df.union(incoming_df), incoming_df, zones)

    refreshed_df = mart.table.read()
    assert set(january_files) < set(refreshed_df.inputFiles())
    months_df = refreshed_df.select("revenue_month", "refreshed")
    assert_rows_equal(months_df, [(datetime(2019, 1, 1), False), (None, True)])
    rebuilt_df = zone_revenue_by_month(
        get_raw_fact_rows(existing_df.union(incoming_df), zones)
    )
    assert_rows_equal(refreshed_df.drop("refreshed"), rebuilt_df.collect())
