"""Boundary value tests for column expressions."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from curbline.functions import codes, numbers, times
from curbline.functions.columns import snake_case
from curbline.functions.text import parse_field
from tests.support import create_df


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(spark, data_type, expected, expression):
    assert (
        dict(zip(expected, evaluate(spark, data_type, expected, expression)))
        == expected
    )


def test_snake_case_splits_only_on_uppercase_after_lowercase_or_digit():
    names = ["VendorID", "RatecodeID", "PULocationID", "zone2Name", "trip_type"]
    expected = ["vendor_id", "ratecode_id", "pulocation_id", "zone2_name", "trip_type"]
    assert [snake_case(name) for name in names] == expected


def test_unknown_payment_types_map_to_empty_label(spark):
    expected = {
        1: "Credit card",
        6: "Voided trip",
        0: "EMPTY",
        7: "EMPTY",
        None: "EMPTY",
    }
    assert_evaluates_to(spark, "bigint", expected, codes.payment_description("value"))


def test_trip_key_is_unique_per_timestamp_and_operator(spark):
    timestamps = [None, "2019-01-01 00:00:00", "2019-01-01 00:00:00.5"]
    operators = [None, "", "|", "b1", "B1", "B1 ", "2019-01-01 00:00:00"]
    pairs = [(ts, operator) for ts in timestamps for operator in operators]
    df = create_df(spark, "time timestamp_ntz, base string", pairs * 2)
    keys = {row[0] for row in df.select(codes.trip_key("time", "base")).collect()}
    assert len(keys) == len(pairs)
    assert None not in keys


def test_base_codes_are_normalized_and_malformed_codes_become_null(spark):
    expected = {
        " b012 ": "B012",
        "B": None,
        "B1\n": None,
        "N/A": None,
        "  ": None,
        None: None,
    }
    assert_evaluates_to(
        spark, "string", expected, codes.licensed_base(codes.clean_base("value"))
    )


def test_to_integer_rounds_half_away_from_zero_and_nulls_invalid_values(spark):
    expected = {
        "1": 1,
        "1.0": 1,
        "2.5": 3,
        "-2.5": -3,
        "x": None,
        "": None,
        "1e25": None,
    }
    assert_evaluates_to(spark, "string", expected, numbers.to_integer("value"))


AMOUNTS = st.one_of(
    st.integers(-2_000_000, 2_000_000).map(lambda cents: cents / 100),
    st.floats(-1e6, 1e6),
    st.sampled_from([math.nan, math.inf, -math.inf, None]),
)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.lists(AMOUNTS, max_size=30))
def test_exact_sum_matches_decimal_sum(spark, values):
    amounts = [
        Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        for value in values
        if value is not None and math.isfinite(value)
    ]
    expected = sum(amounts) if amounts else None
    assert evaluate(spark, "double", values, numbers.exact_sum("value")) == [expected]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        ("bigint", {"7": 7, "-1.0": -1, "3.": 3}, ["1.5", " 1", "1L", "9" * 20, "NaN"]),
        ("int", {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "1e3": 1000.0},
            ["1d", "0x1p3", "NaN", "Infinity"],
        ),
        ("string", {" a ": " a "}, []),
        (
            "timestamp_ntz",
            {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)},
            [
                "2020",
                "2020-02-30 00:00:00",
                "2020-01-01 24:00:00",
                "2020-01-01T00:00:00",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert_evaluates_to(spark, "string", expected, parse_field(col("value"), kind))


def test_hours_between_truncates_and_ignores_dst(spark):
    intervals = [
        ("2019-10-11 18:00:00", "2091-10-11 18:30:00"),
        ("2019-01-01 00:59:00", "2019-01-01 01:01:00"),
        ("2019-03-10 01:00:00", "2019-03-10 04:00:00"),
        ("2019-01-01 02:30:00", "2019-01-01 01:00:00"),
    ]
    df = create_df(spark, "start timestamp_ntz, end timestamp_ntz", intervals)
    hours_df = df.select(times.hours_between("start", "end"))
    assert [row[0] for row in hours_df.collect()] == [631_152, 0, 3, -1]


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    gap_ts = datetime(2019, 3, 10, 2, 30)
    assert_evaluates_to(
        spark,
        "timestamp_ntz",
        {gap_ts: datetime(2019, 3, 10, 2)},
        times.hour_start("value"),
    )
    round_trip = times.to_utc_timestamp_ntz(
        timestamp_seconds(times.epoch_seconds("value"))
    )
    assert_evaluates_to(spark, "timestamp_ntz", {gap_ts: gap_ts}, round_trip)


def test_date_range_includes_full_start_and_end_dates(spark):
    expected = {
        "2022-05-31 23:59:59": False,
        "2022-06-01 00:00:00": True,
        "2022-06-30 23:59:59.999999": True,
        "2022-07-01 00:00:00": False,
    }
    in_june = times.on_dates("value", date(2022, 6, 1), date(2022, 6, 30))
    assert_evaluates_to(spark, "timestamp_ntz", expected, in_june)


def test_in_months_supports_non_contiguous_months_and_null(spark):
    months = [date(2019, 12, 1), date(2020, 1, 1), date(2020, 3, 1), None]
    included = [
        "2019-12-01 00:00:00",
        "2020-01-31 23:59:59",
        "2020-03-31 23:59:59",
        None,
    ]
    excluded = [
        "2019-11-30 23:59:59",
        "2020-02-01 00:00:00",
        "2020-02-29 12:00:00",
        "2020-04-01",
    ]
    expected = dict.fromkeys(included, True) | dict.fromkeys(excluded, False)
    assert_evaluates_to(
        spark, "timestamp_ntz", expected, times.in_months("value", months)
    )
