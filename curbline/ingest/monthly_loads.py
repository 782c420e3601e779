"""Incremental monthly loads into a dataset partitioned by pickup date.

Late-arriving trips spread a pickup date across several deliveries, so overwriting a whole date
partition would lose rows. Each date is therefore subpartitioned by delivery month, and a load
overwrites only its own subpartitions.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    when,
)

from curbline.functions.columns import snake_case
from curbline.functions.times import day_of
from curbline.ingest.csv_loads import PICKUP_DATE, billable_trips, is_billable
from curbline.quality.assertions import ASSERTED_FIELDS
from curbline.schemas import GREEN, GREEN_CSV_SCHEMA, to_ddl
from curbline.sinks.files import read_dataset, overwrite_partitions
from curbline.sources.csv_files import CsvDelivery
from curbline.storage import Folder

_MONTH = "[0-9]{4}-[0-9]{2}"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_FILTER_FIELDS = {**ASSERTED_FIELDS, GREEN.pickup_column: "timestamp_ntz"}
_DATASET_SCHEMA = {
    **{snake_case(name): dtype for name, dtype in GREEN_CSV_SCHEMA.items()},
    PICKUP_DATE: "date",
    "delivery_month": "string",
}


def _extract_file_month() -> Column:
    return regexp_extract("file_name", f"({_MONTH})[^/]*$", 1)


def list_delivery_months(delivery: CsvDelivery) -> list[str]:
    """Return the distinct ``yyyy-MM`` months in the delivery's file names, in ascending order."""
    months_df = delivery.headers.select(_extract_file_month()).distinct()
    return sorted(month for (month,) in months_df.collect() if month)


def select_month_files(delivery: CsvDelivery, month: str) -> CsvDelivery:
    """Select the files whose names contain the given ``yyyy-MM`` month."""
    return delivery.files_where(_extract_file_month() == month)


def find_undated_files(delivery: CsvDelivery) -> DataFrame:
    """Return the file names that do not contain a month."""
    return delivery.headers.filter(_extract_file_month() == "").select("file_name")


def preview_months(delivery: CsvDelivery) -> DataFrame:
    """Dry run: count total trips, billable trips and billable pickup dates per month and vendor."""
    billable = is_billable()
    return (
        delivery.per_file(delivery_month=_extract_file_month())
        .by_name(_FILTER_FIELDS, "delivery_month")
        .groupBy("delivery_month", col("VendorID").alias("vendor_id"))
        .agg(
            count("*").alias("delivered_trips"),
            count_if(billable).alias("kept_trips"),
            count_distinct(when(billable, day_of(GREEN.pickup_column))).alias(
                "pickup_dates"
            ),
        )
    )


def load_month(delivery: CsvDelivery, month: str, dataset_path: str) -> None:
    """Load or reload one delivery month, leaving all other months unchanged."""
    if not re.fullmatch(_MONTH, month):
        raise ValueError(f"Expected a month as yyyy-MM, not {month!r}.")
    files = select_month_files(delivery, month)
    trips_df = billable_trips(files.by_name(GREEN_CSV_SCHEMA))
    folder = Folder(trips_df.sparkSession, dataset_path)
    existing_partitions = set(folder.find(f"*/delivery_month={month}"))
    output_df = trips_df.withColumn("delivery_month", lit(month))
    overwrite_partitions(output_df, dataset_path, [PICKUP_DATE, "delivery_month"])
    if existing_partitions:
        # Truncate stale partitions: a corrected delivery may omit previously loaded dates.
        for partition in existing_partitions - _get_target_partitions(files, month):
            trips_df.drop(PICKUP_DATE).limit(0).write.parquet(
                folder / partition, mode="overwrite"
            )


def _get_target_partitions(files: CsvDelivery, month: str) -> set[str]:
    dates_df = billable_trips(files.by_name(_FILTER_FIELDS)).select(
        col(PICKUP_DATE).cast("string")
    )
    return {
        f"{PICKUP_DATE}={pickup_date or _NULL_PARTITION_VALUE}/delivery_month={month}"
        for (pickup_date,) in dates_df.distinct().collect()
    }


def read_loaded_trips(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Read the trips from all loaded months, including the ``delivery_month`` column."""
    Folder(spark, dataset_path).make()
    return read_dataset(spark, dataset_path, to_ddl(_DATASET_SCHEMA))
