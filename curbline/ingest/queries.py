"""Ingestion jobs over the tables in a data directory. Each run writes to a new warehouse."""

import logging
from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lit, month, trunc

from curbline.analytics.questions import compute_reconciliation_counts
from curbline.functions.columns import snake_case
from curbline.ingest import lake, monthly_loads, records
from curbline.ingest.refunds import settle_refunds
from curbline.ingest.trip_merge import MergedTrips
from curbline.operators.joins import join_zones, union_all
from curbline.operators.partitions import repartition_for_parsing
from curbline.schemas import (
    FHV,
    FHV_CSV_SCHEMA,
    GREEN,
    PERSON_SCHEMA,
    PERSON_KEY_SCHEMA,
    SERVICES,
    TAXIS,
    YELLOW,
)
from curbline.session import (
    small_split_settings,
    many_partitions_settings,
    run_concurrently,
)
from curbline.sinks.database import database_for_run
from curbline.sinks.files import export_csv
from curbline.sinks.warehouse import Warehouse
from curbline.sources.json_records import profile_keys_per_load, expand_payload
from curbline.sources.tables import read_csv_archive, read_table, read_trips, read_zones
from curbline.storage import materialize, new_folder

log = logging.getLogger(__name__)

_PERSON_COLUMNS = {
    snake_case(key): data_type for key, data_type in PERSON_SCHEMA.items()
}


def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files of every service in the data lake and return a summary per file."""
    location = new_folder(spark, "lake")
    landing_tasks = [
        partial(
            lake.land_trips,
            read_table(spark, data_dir, service.table),
            service,
            location,
        )
        for service in SERVICES
    ]
    run_concurrently(spark, *landing_tasks)
    return union_all(
        lake.summarize_landed_months(spark, service, location) for service in SERVICES
    )


def warehouse_year_tables(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Publish a year of green trips as three table types and return their reconciliation counts."""
    warehouse = Warehouse.for_run(spark, "year_tables")
    location = warehouse.folder / "lake"
    in_year = col("file_month").between(date(year, 1, 1), date(year, 12, 31))
    raw = read_table(spark, data_dir, GREEN.table).filter(in_year)
    lake.land_trips(raw, GREEN, location)
    tables = lake.publish_year(warehouse, location, GREEN, year)
    june_range = date(year, 6, 1), date(year, 6, 30)
    counts = union_all(
        compute_reconciliation_counts(table, GREEN, *june_range).select(
            lit(kind).alias("table_kind"), "*"
        )
        for kind, table in tables.items()
    ).withColumnRenamed("range_distinct_pickups", "june_distinct_pickups")
    with many_partitions_settings(spark):
        return materialize(counts)


def export_trips_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the for-hire trips with their zone names as CSV, and read the files back."""
    trips = read_table(spark, data_dir, FHV.table)
    zones = read_zones(spark, data_dir)
    trips_with_zones = join_zones(
        trips, zones, "left", pickup="pulocationid", dropoff="dolocationid"
    )
    export_df = trips_with_zones.select(*FHV_CSV_SCHEMA, "pickup_zone", "dropoff_zone")
    return export_csv(export_df, location or new_folder(spark, "export"))


def green_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the monthly green CSV loads and report how many trips would pass the filters."""
    return monthly_loads.preview_months(read_csv_archive(spark, data_dir, GREEN))


def incremental_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yellow trips in six-month batches, so that corrections replace the original rows."""
    trips = read_trips(spark, data_dir, YELLOW)
    file_month = col("file_month")
    half_year_start = add_months(
        trunc(file_month, "year"), (month(file_month) > 6).cast("int") * 6
    )
    batches = [
        trips.filter((file_month >= start) & (file_month < add_months(lit(start), 6)))
        for (start,) in sorted(trips.select(half_year_start).distinct().collect())
    ]
    merged = MergedTrips(Warehouse.for_run(spark, "trip_merge"))
    with small_split_settings(spark):
        for load_no, batch in enumerate(batches or [trips], 1):
            merged.merge(batch, load_no)
    return merged.table.read().select(
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "tip_amount",
        "total_amount",
        "file_month",
    )


def settle_trip_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, and write the trips net of cancelled pairs."""
    return settle_refunds(
        Warehouse.for_run(spark, "refunds"), read_trips(spark, data_dir, *TAXIS)
    )


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_records")


def _iter_loads_with_inferred_schema(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    return records.iter_loads(
        _register(spark, data_dir), PERSON_KEY_SCHEMA, discover=True
    )


def _select_person_columns(table: DataFrame) -> DataFrame:
    """Select and cast the five person columns, filling missing columns with null."""
    columns = [
        (col(name) if name in table.columns else lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in _PERSON_COLUMNS.items()
    ]
    return table.select(columns)


def _log_age_totals(table: DataFrame, step_name: str) -> None:
    person_count, age_sum = (
        _select_person_columns(table).agg(count("*"), F.sum("age")).first()
    )
    log.info(
        "After %s: %d people, whose ages add up to %s.",
        step_name,
        person_count,
        age_sum,
    )


def people_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load of person records by id, evolving the schema as new columns appear."""
    people = records.KeyedTable(
        Warehouse.for_run(spark, "register"), "people_merged", "id"
    )
    with small_split_settings(spark):
        for index, (load_no, batch) in enumerate(
            _iter_loads_with_inferred_schema(spark, data_dir)
        ):
            write = people.merge if index else people.replace
            write(batch, load_no)
    merged = people.table.read()
    _log_age_totals(merged, "merging")
    return _select_person_columns(merged)


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each person, with validity ranges in load numbers."""
    history = records.HistoryTable(
        Warehouse.for_run(spark, "register"), "people_history", "id"
    )
    with small_split_settings(spark):
        for load_no, batch in records.iter_loads(
            _register(spark, data_dir), PERSON_SCHEMA
        ):
            history.apply(batch, load_no)
    return history.table.read()


def people_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's inserts, updates, unchanged rows and rejects."""
    people = expand_payload(
        repartition_for_parsing(_register(spark, data_dir)), PERSON_SCHEMA
    )
    return records.summarize_merge_changes(
        people, "id", [name for name in _PERSON_COLUMNS if name != "id"]
    )


def people_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of the person records per load, including when each first appears."""
    return profile_keys_per_load(repartition_for_parsing(_register(spark, data_dir)))
