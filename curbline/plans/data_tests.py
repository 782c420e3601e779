"""Data quality tests for the warehouse models."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbline.functions.codes import PAYMENT_TYPES
from curbline.operators.joins import union_all
from curbline.plans.marts import REVENUE_MART
from curbline.quality.checks import (
    ERROR,
    PASS,
    WARN,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    find_failing_rows,
    run_checks,
)

log = logging.getLogger(__name__)

PAYMENT_TYPE_CHECK = AcceptedValues("payment_type", tuple(PAYMENT_TYPES))
# The staged taxi columns that the tests read, directly or through the mart.
TESTED_COLUMNS = (
    "tripid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "total_amount",
    "payment_type",
)

_LOG_LEVELS = {PASS: logging.INFO, WARN: logging.WARNING, ERROR: logging.ERROR}


def get_model_tests(zone_lookup: DataFrame) -> dict[str, list[Check]]:
    """Return the tests by model name. Use ``test.violations(model)`` to get a test's failing rows."""
    zone_ids = zone_lookup.select("locationid")

    def build_taxi_tests(dropoff_severity: str) -> list[Check]:
        return [
            Unique("tripid"),
            NotNull("tripid"),
            Relationship("pickup_locationid", zone_ids),
            Relationship("dropoff_locationid", zone_ids, severity=dropoff_severity),
            PAYMENT_TYPE_CHECK,
        ]

    return {
        "stg_green_tripdata": build_taxi_tests(dropoff_severity=ERROR),
        "stg_yellow_tripdata": build_taxi_tests(dropoff_severity=WARN),
        "stg_fhv_tripdata": [Unique("tripid"), NotNull("tripid")],
        REVENUE_MART: [NotNull("revenue_monthly_total_amount", severity=ERROR)],
    }


def run_model_tests(
    models: Mapping[str, DataFrame], zone_lookup: DataFrame
) -> DataFrame | None:
    """Return the combined ``run_checks`` report for the given models, or None if none has tests."""
    reports = [
        run_checks(models[name], tests).select(lit(name).alias("model"), "*")
        for name, tests in get_model_tests(zone_lookup).items()
        if name in models
    ]
    return union_all(reports) if reports else None


def get_test_violations(
    models: Mapping[str, DataFrame], zone_lookup: DataFrame
) -> DataFrame:
    """Return each failing row as JSON in ``failing_row``, once per test it fails."""
    return union_all(
        find_failing_rows(models[name], tests).select(lit(name).alias("model"), "*")
        for name, tests in get_model_tests(zone_lookup).items()
        if name in models
    )


def log_test_results(report: DataFrame) -> bool:
    """Log each row of a ``run_model_tests`` report and return True if none has an error status."""
    results = report.collect()
    for result in results:
        log.log(
            _LOG_LEVELS[result.status],
            "%(status)s: %(test_name)s on %(model)s.%(column_name)s, %(failures)d failures.",
            result.asDict(),
        )
    return all(result.status != ERROR for result in results)
