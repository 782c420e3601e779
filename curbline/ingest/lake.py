"""Land monthly Parquet files in the data lake and publish them as yearly tables.

Each month is an independently readable partition at ``<lake>/<service>/file_month=<first day>``.
"""

from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_format, lit
from pyspark.sql.types import StructType

from curbline.functions.times import day_of
from curbline.ingest.conform import ABSENT, conform, detect_schema_drift
from curbline.schemas import PARTITION_DATE, TABLE_SCHEMAS, Schema, Service, to_ddl
from curbline.session import run_concurrently
from curbline.sinks.files import read_dataset
from curbline.sinks.warehouse import Warehouse
from curbline.storage import Folder


def land_files(
    spark: SparkSession,
    source_dir: str,
    service: Service,
    year: int | None,
    lake: str,
    conformed: bool = False,
) -> None:
    """Land a directory's ``<service>_tripdata_<yyyy-MM>.parquet`` files for one year or all years.

    Data is copied unchanged unless ``conformed`` is set, which casts it to the service's schema.
    Column types drift between months, so each file is copied by a separate job that overwrites
    only that month's partition.
    """
    folder = Folder(spark, source_dir)
    pattern = f"{service.table}_{year or '????'}-??.parquet"

    def land_file(file_name: str) -> None:
        month = date.fromisoformat(
            file_name.removeprefix(f"{service.table}_")[:7] + "-01"
        )
        df = spark.read.parquet(folder / file_name).withColumn("file_month", lit(month))
        land_trips(
            conform(df, TABLE_SCHEMAS[service.table]) if conformed else df,
            service,
            lake,
        )

    file_names = folder.find(pattern)
    if not file_names:
        raise FileNotFoundError(folder / pattern)
    run_concurrently(
        spark, *(partial(land_file, file_name) for file_name in file_names)
    )


def land_trips(raw: DataFrame, service: Service, lake: str) -> None:
    """Write raw trips partitioned by ``file_month``, using dynamic partition overwrite.

    Source files are already grouped by month, so no shuffle is needed.
    """
    raw.write.partitionBy("file_month").save(
        f"{lake}/{service.name}",
        "parquet",
        "overwrite",
        partitionOverwriteMode="dynamic",
    )


def summarize_landed_months(
    spark: SparkSession, service: Service, lake: str
) -> DataFrame:
    """Return the source file name, row count and pickup time range for each landed month."""
    pickup_column = service.pickup_column
    schema_ddl = to_ddl({pickup_column: "timestamp_ntz", "file_month": "date"})
    file_name = date_format("file_month", f"'{service.table}_'yyyy-MM'.parquet'")
    return (
        read_dataset(spark, f"{lake}/{service.name}", schema_ddl)
        .groupBy(lit(service.name).alias("service"), "file_month")
        .agg(
            file_name.alias("file_name"),
            count("*").alias("row_count"),
            F.min(pickup_column).alias("first_pickup"),
            F.max(pickup_column).alias("last_pickup"),
        )
    )


def _merge_month_schemas(
    spark: SparkSession, folder: Folder, month_glob: str, schema: Schema
) -> StructType:
    """Merge the schemas of the matching months. On a type conflict, report the drifted columns."""
    try:
        return (
            spark.read.option("mergeSchema", True)
            .parquet(folder / f"{month_glob}/*.parquet")
            .schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        mismatches = [
            f"{column} is {dtype} in {partition}"
            for partition in folder.find(month_glob)
            for column, dtype in detect_schema_drift(
                spark.read.parquet(folder / partition), schema
            ).items()
            if dtype != ABSENT
        ]
        raise ValueError(
            f"Land these months conformed first: {'; '.join(mismatches)}."
        ) from error


def publish_year(
    warehouse: Warehouse, lake: str, service: Service, year: int
) -> dict[str, DataFrame]:
    """Publish a year of landed data as three tables and return them keyed by table type.

    ``<service>_tripdata_<year>`` is a managed copy, and ``..._external`` reads the files in place.
    ``..._partitioned`` is partitioned by pickup date and sorted by pickup location, which enables
    partition pruning for date filters and data skipping for location filters.
    Months with conflicting column types cannot share a table and are rejected before any writes.
    """
    table_name = f"{service.table}_{year}"
    month_glob = f"{service.name}/file_month={year}-*"
    folder = Folder(warehouse.spark, lake)
    if folder.find(f"{month_glob}/*.parquet"):
        schema = _merge_month_schemas(
            warehouse.spark, folder, month_glob, TABLE_SCHEMAS[service.table]
        )
    else:
        # Spark rejects a glob with no matches, and there are no files to infer the schema from.
        folder.make(month_glob.replace("*", "01-01"))
        schema = StructType.fromDDL(to_ddl(TABLE_SCHEMAS[service.table]))
    external_df = warehouse.replace_external_table(
        f"{table_name}_external", folder / month_glob, schema
    )
    managed_df = warehouse.replace_managed_table(table_name, external_df)
    partitioned_df = warehouse.replace_table(
        f"{table_name}_partitioned",
        managed_df.withColumn(PARTITION_DATE, day_of(service.pickup_column)),
        partition_by=[PARTITION_DATE],
        cluster_by=["pulocationid"],
    )
    return {
        "external": external_df,
        "managed": managed_df,
        "partitioned": partitioned_df,
    }
