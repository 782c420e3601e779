"""Audits of raw trips. ``trips`` is the output of ``normalize_trips`` or ``read_trips``."""

from functools import reduce
from operator import sub

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    negative,
    stack,
    struct,
    when,
)

from curbline.functions.columns import quoted
from curbline.functions.numbers import add_cents, whole_cents
from curbline.functions.times import in_year, month_index
from curbline.operators.joins import (
    UNKNOWN_BOROUGH,
    broadcast_if_small,
    join_zones,
    union_all,
)
from curbline.plans.staging import (
    CHARGES,
    FHV_YEAR,
    TRIP_KEY,
    clean_taxi_trips,
    deduplicate_taxi_trips,
)
from curbline.quality.checks import Relationship, find_duplicate_keys
from curbline.schemas import LOCATION_COLUMNS, Service

_FILE_KEY = ("service_type", "file_month")
_CENTS_DECIMAL_TYPE = "decimal(24,2)"


def count_nulls(raw: DataFrame, service: Service) -> DataFrame:
    """Count nulls per column and monthly file in a service's raw table."""
    columns = [name for name in raw.columns if name != "file_month"]
    null_count = col("row_count") - col("filled")
    return (
        raw.groupBy("file_month")
        .agg(
            count("*").alias("row_count"),
            *(count(quoted(name)).alias(name.lower()) for name in columns),
        )
        .unpivot(["file_month", "row_count"], None, "column_name", "filled")
        .select(
            lit(service.label).alias("service_type"),
            "file_month",
            "column_name",
            "row_count",
            null_count.alias("null_count"),
            (null_count == 0).alias("passed"),
        )
    )


def find_unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the pickup and dropoff IDs missing from the zone lookup, with their row counts."""
    location_ids = trips.unpivot(
        "service_type", LOCATION_COLUMNS, "column_name", "locationid"
    )
    unmatched = Relationship("locationid", zones.select("locationid")).violations(
        location_ids
    )
    return unmatched.groupBy(*location_ids.columns).agg(count("*").alias("n_records"))


def audit_delivery_lags(trips: DataFrame) -> DataFrame:
    """Count on-time, late, early, undated and negative-duration trips per monthly file."""
    lag = col("lag")
    ends_before_start = col("dropoff_datetime") < col("pickup_datetime")
    return (
        trips.withColumn(
            "lag", month_index("file_month") - month_index("pickup_datetime")
        )
        .groupBy(*_FILE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(lag == 0).alias("on_time"),
            count_if(lag > 0).alias("late"),
            count_if(lag < 0).alias("early"),
            count_if(lag.isNull()).alias("undated"),
            F.max(lag).alias("max_lag_months"),
            count_if(ends_before_start).alias("ends_before_start"),
        )
    )


def reconcile_fare_totals(trips: DataFrame) -> DataFrame:
    """Compare trip totals with the sum of their charges, per monthly file and vendor.

    Each amount is rounded to cents first. Nearly all rows contain only typical amounts and are
    computed in integer ``cents``; the rest fall back to a decimal ``amount``.
    """
    amount_cols = ["total_amount", *CHARGES, "congestion_surcharge"]
    cents, amount = col("cents"), col("amount")
    decimal_diff = reduce(
        sub, (col(name).try_cast(_CENTS_DECIMAL_TYPE) for name in amount_cols)
    )
    return (
        clean_taxi_trips(trips)
        .filter(isnotnull("total_amount"))
        .fillna(0.0, amount_cols)
        .withColumn("cents", reduce(sub, map(whole_cents, amount_cols)))
        .withColumn("amount", when(cents.isNull(), decimal_diff))
        .groupBy(*_FILE_KEY, "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if((cents != 0) | (amount != 0)).alias("mismatched"),
            add_cents(F.sum(cents), F.sum(amount)).alias("net_difference"),
            add_cents(F.sum(F.abs(cents)), F.sum(F.abs(amount))).alias(
                "gross_difference"
            ),
        )
    )


def find_conflicting_duplicates(trips: DataFrame) -> DataFrame:
    """Return the duplicate trip keys whose rows differ in any column other than ``file_month``.

    Duplicate keys are found first, using only the key columns. Only their rows are compared in
    full, and those are shuffled by content, which spreads a hot key across all tasks.
    """
    cleaned = clean_taxi_trips(trips).filter(isnotnull("vendorid"))
    duplicate_keys = find_duplicate_keys(cleaned, TRIP_KEY).select(
        struct(*TRIP_KEY).alias("repeated")
    )
    join_condition = [equal_null(name, f"repeated.{name}") for name in TRIP_KEY]
    content = struct(
        *(name for name in cleaned.columns if name not in (*TRIP_KEY, "file_month"))
    )
    return (
        cleaned.join(broadcast_if_small(duplicate_keys), join_condition, "left_semi")
        .groupBy("service_type", "vendorid", "pickup_datetime")
        .agg(
            count("*").alias("n_records"),
            count_distinct(content).alias("versions"),
            count_distinct("file_month").alias("deliveries"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
        )
        .filter(col("versions") > 1)
    )


def reconcile_row_counts(
    taxi_trips: DataFrame, for_hire_trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Count the rows per monthly file that reach the fact tables or are dropped by each rule.

    The duplicate count is the number of rows with a vendor minus the deduplicated row count, which
    avoids ranking all rows for a key in a single partition.
    """
    initial_outcome = when(isnull("vendorid"), "no_vendor").otherwise("duplicate")
    raw_entries = clean_taxi_trips(taxi_trips).select(
        *_FILE_KEY, initial_outcome, lit(1)
    )

    deduplicated = deduplicate_taxi_trips(taxi_trips).select(
        *_FILE_KEY, *LOCATION_COLUMNS, lit(1).alias("survived")
    )
    in_scope = coalesce(in_year("pickup_datetime", FHV_YEAR), lit(False))
    for_hire = for_hire_trips.select(
        *_FILE_KEY, *LOCATION_COLUMNS, (~in_scope).alias("outside_year")
    )
    trips_with_zones = join_zones(
        union_all([deduplicated, for_hire]),
        zones.fillna(UNKNOWN_BOROUGH, "borough"),
        "left",
        pickup="pulocationid",
        dropoff="dolocationid",
    )
    pickup_borough = col("pickup_borough")
    dropoff_borough = col("dropoff_borough")
    outcome = (
        when(col("outside_year"), "outside_year")
        .when(pickup_borough.isNull() | dropoff_borough.isNull(), "missing_zone")
        .when(
            lit(UNKNOWN_BOROUGH).isin(pickup_borough, dropoff_borough),
            "unknown_borough",
        )
        .otherwise("kept")
    )
    entries = stack(lit(2), outcome, lit(1), lit("duplicate"), negative("survived"))
    return (
        trips_with_zones.select(*_FILE_KEY, entries.alias("outcome", "rows"))
        .union(raw_entries)
        .groupBy(*_FILE_KEY, "outcome")
        .agg(F.sum("rows").alias("n_records"))
        .filter(col("n_records") > 0)
    )
