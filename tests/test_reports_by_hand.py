"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import json
import logging
from datetime import date, datetime
from decimal import Decimal

import pytest

from curbline.cli.reports import QUERIES
from curbline.ingest import refunds
from curbline.schemas import GREEN
from curbline.sources.tables import read_trips
from tests.support import assert_rows_equal, write_tables

ZONES = [(1, "North", "Quay", None), (2, "Unknown", "Nowhere", None)]
JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
NOON = datetime(2019, 1, 5, 12)


def make_trip(pickup=NOON, file_month=JANUARY, **overrides):
    defaults = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 1,
        "total_amount": 10.0,
    }
    return {
        **defaults,
        GREEN.pickup_column: pickup,
        "file_month": file_month,
        **overrides,
    }


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, green_trips=(), **tables):
        data_dir = write_tables(
            tmp_path, zone_lookup=ZONES, green_tripdata=green_trips, **tables
        )
        return QUERIES[name](spark, data_dir)

    return run_report


def test_reconciliation_assigns_one_outcome_per_raw_row(report):
    green_trips = [
        make_trip(),
        make_trip(file_month=FEBRUARY),
        make_trip(vendorid=None),
        make_trip("2019-01-06", dolocationid=2),
        make_trip("2019-01-07", pulocationid=2, dolocationid=9),
    ]
    route = {"pulocationid": 1, "dolocationid": 1, "file_month": JANUARY}
    fhv_trips = [
        {**route, "pickup_datetime": pickup} for pickup in (NOON, NOON, "2018-12-31")
    ]
    outcomes = ("kept", "no_vendor", "unknown_borough", "missing_zone")
    assert_rows_equal(
        report("fact_row_reconciliation", green_trips, fhv_tripdata=fhv_trips),
        [
            *(("Green", JANUARY, outcome, 1) for outcome in outcomes),
            ("Green", FEBRUARY, "duplicate", 1),
            ("FHV", JANUARY, "kept", 2),
            ("FHV", JANUARY, "outside_year", 1),
        ],
    )


def test_conflicts_include_refunds_but_not_resent_duplicates(report):
    resent_trips = [make_trip(vendorid=2), make_trip(vendorid=2, file_month=FEBRUARY)]
    refunded_trips = [
        make_trip(),
        make_trip(),
        make_trip(file_month=FEBRUARY, total_amount=-10.0),
    ]
    conflicts_df = report("duplicate_trip_conflicts", resent_trips + refunded_trips)
    assert_rows_equal(conflicts_df, [("Green", 1, NOON, 3, 2, 2, -10.0, 10.0)])


def test_fare_differences_offset_in_net_but_not_gross_total(report):
    green_trips = [
        make_trip(total_amount=0.3, fare_amount=0.1, extra=0.2),
        make_trip(fare_amount=7.5),
        make_trip(fare_amount=9.0, tip_amount=2.0),
        make_trip(total_amount=None, fare_amount=1.0),
    ]
    expected = [("Green", JANUARY, 1, 3, 2, Decimal("1.5"), Decimal("3.5"))]
    assert_rows_equal(report("fare_total_reconciliation", green_trips), expected)


def test_revenue_growth_compares_calendar_months(report):
    revenue = {
        "2019-01": 10.0,
        "2019-02": 15.0,
        "2019-04": 0.0,
        "2019-05": 5.0,
        "2020-01": 40.0,
    }
    green_trips = [
        make_trip(f"{month}-09", total_amount=total) for month, total in revenue.items()
    ]
    growth_rows = (
        report("zone_revenue_growth", green_trips).orderBy("revenue_month").collect()
    )
    assert [row.month_growth for row in growth_rows] == [None, 0.5, None, None, None]
    assert [row.year_growth for row in growth_rows] == [None, None, None, None, 3.0]


def test_merge_report_counts_each_record_once(report):
    first_load = [{"ID": 1, "Age": 1}, {"ID": 1, "Age": 2}, {"ID": 2}]
    second_load = [{"ID": 1, "Age": 2}, {"ID": 2, "Age": 9}, {"ID": 3}, {"Age": 4}]
    loads = [(1, person) for person in first_load] + [
        (2, person) for person in second_load
    ]
    records = [
        (n, load_no, json.dumps(person)) for n, (load_no, person) in enumerate(loads)
    ]
    changes_df = report("people_merge_changes", people_records=records)
    assert_rows_equal(changes_df, [(1, 2, 0, 0, 1, 0, 2), (2, 1, 1, 1, 0, 1, 3)])


def test_build_comparison_reports_added_removed_and_changed_facts(report, caplog):
    caplog.set_level(logging.INFO, "curbline")
    green_trips = [
        make_trip(vendorid=1),
        make_trip(vendorid=2, lpep_dropoff_datetime="2019-01-05 11:00"),
        make_trip(vendorid=3, pulocationid=0),
        make_trip(vendorid=3),
        make_trip(vendorid=4),
        make_trip(
            vendorid=4,
            file_month=FEBRUARY,
            tip_amount=None,
            total_amount=12.0,
            trip_type=2,
        ),
    ]
    assert_rows_equal(
        report("compare_model_builds", green_trips).drop(
            "service_type", "pickup_datetime"
        ),
        [
            (2, "removed", None, 10, None),
            (3, "added", None, None, 10),
            (4, "changed", "total_amount,trip_type", 10, 12),
        ],
    )
    assert "'equal': 1" in caplog.text


def test_each_refund_cancels_at_most_one_charge(spark, tmp_path, warehouse):
    def make_refund(file_month, **overrides):
        return make_trip(file_month=file_month, total_amount=-9.995, **overrides)

    green_trips = [
        make_trip(file_month=MARCH),
        make_trip(file_month=FEBRUARY),
        make_trip(vendorid=2),
        make_refund(JANUARY),
        make_refund(MARCH, payment_type=4),
        make_trip(None),
        make_refund(FEBRUARY, pickup=None),
    ]
    trips_df = read_trips(
        spark, write_tables(tmp_path / "raw", green_tripdata=green_trips), GREEN
    )
    settled_df = refunds.settle_refunds(warehouse, trips_df).select(
        "refund_month", "charge_month"
    )
    assert_rows_equal(
        settled_df, [(JANUARY, FEBRUARY), (MARCH, None), (FEBRUARY, None)]
    )
    net_trips_df = warehouse.table(refunds.NET_TRIPS).select(
        "vendorid", "pickup_datetime"
    )
    assert_rows_equal(net_trips_df, [(1, None), (2, NOON)])
    assert warehouse.table(refunds.UNMATCHED_REFUNDS).count() == 2
