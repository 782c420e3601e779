"""Queries that build the warehouse models from the tables in a data directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curbline.functions.times import month_start
from curbline.operators.joins import union_all
from curbline.plans import build, compare, data_tests, facts, marts
from curbline.plans.staging import TRIP_KEY, stage_for_hire_trips, stage_taxi_trips
from curbline.plans.stored_views import store_staging_view
from curbline.schemas import FHV, SERVICES, TAXIS
from curbline.sinks.warehouse import BucketSpec, Warehouse
from curbline.sources.tables import normalize_trips, read_table, read_trips, read_zones
from curbline.storage import materialize, new_temp_folder


def _raw_table_reader(spark: SparkSession, data_dir: str) -> build.RawTableReader:
    return partial(read_table, spark, data_dir)


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of clean, deduplicated green trips."""
    return build.publish_view(build.STAGED_GREEN, _raw_table_reader(spark, data_dir))


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of clean, deduplicated yellow trips, with the same schema as green trips."""
    return build.publish_view(build.STAGED_YELLOW, _raw_table_reader(spark, data_dir))


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of 2019 for-hire trips."""
    return build.publish_view(build.STAGED_FHV, _raw_table_reader(spark, data_dir))


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views with row limits for quick development runs, and count their rows."""
    return union_all(
        build.publish_view(
            model, _raw_table_reader(spark, data_dir), test_run=True
        ).agg(
            lit(model.name).alias("model"),
            lit(model.row_cap).cast("bigint").alias("row_cap"),
            count("*").alias("row_count"),
        )
        for model in build.STAGING_MODELS
    )


def _count_staged_rows_by_month(
    spark: SparkSession, warehouse: Warehouse, views: list[str]
) -> DataFrame:
    """Read catalog views by name and return their monthly row counts and total amounts."""
    staged = union_all(
        spark.table(warehouse.qualified(view)).withColumn("model", lit(view))
        for view in views
    )
    return staged.groupBy(
        "model", month_start("pickup_datetime").alias("trip_month")
    ).agg(count("*").alias("rows"), F.sum("total_amount").alias("total_amount"))


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup as a table and build the zone dimension from it."""
    warehouse = Warehouse.for_run(spark, "zones")
    reader = _raw_table_reader(spark, data_dir)
    return build.build_models(warehouse, reader, select=["dim_zones"]).models[
        "dim_zones"
    ]


def fact_trips(spark: SparkSession, data_dir: str, buckets: int = 0) -> DataFrame:
    """Build the table of green and yellow trips between known zones, optionally bucketed by key."""
    staged = stage_taxi_trips(read_trips(spark, data_dir, *TAXIS))
    fact_df = facts.build_taxi_facts(staged, read_zones(spark, data_dir))
    bucket_spec = BucketSpec(TRIP_KEY, buckets) if buckets else None
    return Warehouse.for_run(spark, "facts").replace_table(
        "fact_trips", fact_df, buckets=bucket_spec
    )


def compare_model_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows that would differ if deduplication kept each trip's latest valid delivery.

    Deduplication already partitions the trips by key. Both builds are bucketed by that key, so
    comparing them does not need another shuffle.
    """
    trips = read_trips(spark, data_dir, *TAXIS)
    zones = read_zones(spark, data_dir)
    proposed = compare.build_latest_valid_facts(trips, zones)
    warehouse = Warehouse.for_run(spark, "proposed")
    bucket_spec = BucketSpec.sized_for(trips, TRIP_KEY)
    new_df = warehouse.replace_table("fact_trips", proposed, buckets=bucket_spec)
    old_df = fact_trips(spark, data_dir, bucket_spec.count)
    join_keys = ["service_type", "vendorid", "pickup_datetime"]
    return compare.compare_builds(
        old_df, new_df, join_keys, ignored=["tripid"], shown=["total_amount"]
    )


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of 2019 for-hire trips between known zones."""
    staged = stage_for_hire_trips(read_table(spark, data_dir, FHV.table))
    fact_df = facts.for_hire_facts(staged, read_zones(spark, data_dir))
    return Warehouse.for_run(spark, "facts").replace_table("fact_fhv_trips", fact_df)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the main mart: revenue, trips and averages per zone, month and service."""
    trips = read_trips(spark, data_dir, *TAXIS)
    zones = read_zones(spark, data_dir)
    revenue_df = marts.zone_revenue_by_month(facts.get_raw_fact_rows(trips, zones))
    mart = Warehouse.for_run(spark, "revenue").replace_table(
        marts.REVENUE_MART, revenue_df
    )
    data_tests.log_test_results(
        data_tests.run_model_tests({marts.REVENUE_MART: mart}, zones)
    )
    return mart


def monthly_trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green, yellow and for-hire fact rows by month."""
    zones = read_zones(spark, data_dir)
    taxi_facts = facts.get_raw_fact_rows(
        read_trips(spark, data_dir, *TAXIS), zones, through="dolocationid"
    )
    staged = stage_for_hire_trips(read_table(spark, data_dir, FHV.table))
    return marts.count_trips_by_month(
        taxi_facts, normalize_trips(facts.for_hire_facts(staged, zones), FHV)
    )


def model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests and report each status as pass, warn or error."""
    models = build.define_models(
        _raw_table_reader(spark, data_dir), data_tests.TESTED_COLUMNS
    )
    return data_tests.run_model_tests(models, read_zones(spark, data_dir)).drop(
        "rows_checked"
    )


def model_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail the declared data tests, for investigation."""
    models = build.define_models(_raw_table_reader(spark, data_dir))
    return data_tests.get_test_violations(models, read_zones(spark, data_dir))


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the whole warehouse, and count the rows of each model."""
    warehouse = Warehouse.for_run(spark, "models")
    return build.build_models(warehouse, _raw_table_reader(spark, data_dir)).summary()


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, refresh_from: date = date(2020, 7, 1)
) -> DataFrame:
    """Build the mart from the files before ``refresh_from``, then refresh it with the rest."""
    trips = read_trips(spark, data_dir, *TAXIS)
    zones = read_zones(spark, data_dir)
    is_new = col("file_month") >= refresh_from
    mart = marts.RevenueMart(Warehouse.for_run(spark, "refresh"))
    mart.rebuild(trips.filter(~is_new), zones)
    mart.refresh(trips, trips.filter(is_new), zones)
    return mart.table.read().select(
        "revenue_zone",
        "revenue_month",
        "service_type",
        "revenue_monthly_total_amount",
        "total_monthly_trips",
        "refreshed",
    )
