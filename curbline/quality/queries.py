"""Data quality reports for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from curbline.operators.joins import union_all
from curbline.plans.data_tests import PAYMENT_TYPE_CHECK
from curbline.plans.staging import stage_for_hire_trips, stage_taxi_trips
from curbline.quality import audits
from curbline.quality.checks import find_duplicate_keys
from curbline.schemas import FHV, GREEN, GREEN_CSV_SCHEMA, SERVICES, TAXIS
from curbline.sinks.warehouse import Warehouse
from curbline.sources.tables import read_csv_archive, read_table, read_trips, read_zones


def check_unique_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in staged for-hire trips."""
    staged = stage_for_hire_trips(read_table(spark, data_dir, FHV.table))
    return find_duplicate_keys(staged, ["dispatching_base_num", "pickup_datetime"])


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of each monthly trip file."""
    return union_all(
        audits.count_nulls(read_table(spark, data_dir, service.table), service)
        for service in SERVICES
    )


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the location IDs in raw trips that are missing from the zone lookup."""
    trips = read_trips(spark, data_dir, *SERVICES)
    return audits.find_unmatched_locations(trips, read_zones(spark, data_dir))


def check_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment types in staged trips that are not accepted values."""
    staged = stage_taxi_trips(read_trips(spark, data_dir, *TAXIS))
    invalid_trips = PAYMENT_TYPE_CHECK.violations(staged)
    return invalid_trips.groupBy("service_type", "payment_type").agg(
        count("*").alias("n_records")
    )


def fact_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts, breaking down dropped rows by rule."""
    return audits.reconcile_row_counts(
        read_trips(spark, data_dir, *TAXIS),
        read_trips(spark, data_dir, FHV),
        read_zones(spark, data_dir),
    )


def duplicate_trip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trip keys whose duplicate rows have conflicting values."""
    return audits.find_conflicting_duplicates(read_trips(spark, data_dir, *TAXIS))


def late_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each monthly file for trips from other months and for invalid timestamps."""
    return audits.audit_delivery_lags(read_trips(spark, data_dir, *SERVICES))


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip totals with the sum of their charges, per monthly file and vendor."""
    return audits.reconcile_fare_totals(read_trips(spark, data_dir, *TAXIS))
