"""Physical plan tests for scalability: pushdown, pre-shuffle aggregation and no Python UDFs."""

import re
from datetime import date

import pytest

from curbline.analytics.bases import find_affiliation_groups
from curbline.analytics.questions import count_on_date
from curbline.cli.reports import QUERIES
from curbline.quality.checks import Unique
from curbline.schemas import FHV, GREEN
from curbline.session import session_settings
from curbline.sources.tables import read_table
from curbline.storage import materialize
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    get_physical_plan,
    write_tables,
)

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    # AQE splits skewed partitions by map task, so materialized tables need multiple files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(spark):
    """Yield a function that plans a query with auto-broadcast off, simulating large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(
            QUERIES[name](spark, get_data_dir("sf0.001"))
        )


def get_plan_operators(plan):
    """Return the plan's operator names, ordered from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("zero_fare_count", "EqualTo(fare_amount,0.0)"),
        ("trips_on_date", "LessThan(pickup_datetime,2019-10-16T00:00)"),
        ("stage_fhv_trips", "GreaterThanOrEqual(pickup_datetime,2019-01-01T00:00)"),
        (
            "pickup_locations_in_range",
            "LessThan(lpep_pickup_datetime,2022-07-01T00:00)",
        ),
        ("stage_green_trips", "IsNotNull(vendorid)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize("name", ["top_routes_per_borough", "monthly_trips_by_service"])
def test_fact_counts_prune_amount_columns(plan_of, name):
    assert "fare_amount" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "stage_yellow_trips",
        "daily_longest_trip",
        "peak_concurrent_trips",
        "route_duration_percentiles",
        "duplicate_trip_conflicts",
        "fhv_base_activity",
        "people_merge_changes",
    ],
)
def test_hot_keys_are_reduced_before_first_shuffle(plan_of, name):
    operators = get_plan_operators(plan_of(name))
    pre_shuffle_operator = operators[operators.index("Exchange") - 1]
    assert pre_shuffle_operator in (
        "WindowGroupLimit",
        "HashAggregate",
        "SortAggregate",
    )


@pytest.mark.parametrize(
    "name",
    [
        "model_test_report",
        "monthly_trips_by_service",
        "borough_revenue",
        "max_tip_by_dropoff",
        "longest_distance_day",
        "hourly_demand_profile",
        "trip_duration_outliers",
        "fact_row_reconciliation",
        "check_zone_relationships",
    ],
)
def test_trip_queries_avoid_expensive_joins_and_python_udfs(plan_of, name):
    expensive_ops = re.findall(
        r"SortMergeJoin|NestedLoop|Cartesian|EvalPython", plan_of(name)
    )
    assert expensive_ops == []


@pytest.mark.parametrize("name", ["model_test_report", "model_test_failures"])
def test_model_tests_reuse_deduplicated_trips(plan_of, name):
    operators = get_plan_operators(plan_of(name))
    assert "Window" not in operators and operators.count("Generate") <= 8


def test_unique_check_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 20 = 0, id, -1) AS key"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        duplicates_df = Unique("key").violations(skewed_df)
        assert len(duplicates_df.collect()) == 47_500
        assert "skew=true" in get_physical_plan(duplicates_df)


def test_affiliation_groups_use_skew_join_for_hub_base(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, location):
        df.collect()
        plans.append(get_physical_plan(df))
        return materialize(df, location)

    monkeypatch.setattr(
        "curbline.operators.graphs.materialize", capture_plan_and_materialize
    )
    monkeypatch.setattr("curbline.operators.partitions._ONE_TASK_BYTES", 0)
    trips_df = spark.range(20_000).selectExpr(
        "format_string('B%05d', id) AS dispatching_base_num",
        "'B00001' AS affiliated_base_number",
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        groups_df = find_affiliation_groups(trips_df)
        assert {row[1:] for row in groups_df.collect()} == {("B00000", 20_000)}
        assert "skew=true" in plans[-1] and "skew=true" in get_physical_plan(groups_df)


def test_build_comparison_shuffles_only_null_keys(spark, tmp_path, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "curbline.plans.compare.materialize", capture_plan_and_materialize
    )
    trip = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 1,
        "file_month": "2019-01-01",
    }
    invalid_trip = {
        **trip,
        GREEN.pickup_column: "2019-01-05",
        GREEN.dropoff_column: "2019-01-04",
    }
    zones = [(1, "North", "Quay", None)]
    data_dir = write_tables(
        tmp_path, zone_lookup=zones, green_tripdata=[trip, invalid_trip]
    )
    changes_df = QUERIES["compare_model_builds"](spark, data_dir)
    assert_rows_equal(changes_df.select("change_type"), [("removed",)])
    scans = re.split(r"^\(\d+\) Scan", plans[-1], flags=re.MULTILINE)[1:]
    non_null_scans = [scan for scan in scans if "IsNull(pickup_datetime)" not in scan]
    assert ["Exchange" in get_plan_operators(scan) for scan in non_null_scans] == [
        False,
        False,
    ]


def test_longest_trips_query_avoids_global_sort(plan_of):
    operators = get_plan_operators(plan_of("longest_fhv_trips"))
    assert "TakeOrderedAndProject" in operators
    assert "Exchange" not in operators


def test_daily_count_matches_between_sql_and_dataframe_api(spark, awkward_dir):
    day = date(2019, 10, 15)
    api_df = count_on_date(read_table(spark, awkward_dir, FHV.table), day)
    assert_rows_equal(
        QUERIES["trips_on_date"](spark, awkward_dir, day), api_df.collect()
    )
