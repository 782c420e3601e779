"""Readers for the raw Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.operators.joins import union_all
from curbline.schemas import TABLE_SCHEMAS, Schema, Service, to_ddl
from curbline.sources.csv_files import CsvDelivery


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "zone_lookup")


def read_csv_archive(
    spark: SparkSession, data_dir: str, service: Service
) -> CsvDelivery:
    """Read a service's CSV delivery from its archive table of raw lines."""
    return CsvDelivery.from_archive(
        read_table(spark, data_dir, f"{service.name}_csv_lines")
    )


def normalize_trips(raw_df: DataFrame, service: Service) -> DataFrame:
    """Standardize the pickup and dropoff timestamp column names and add ``service_type``."""
    column_mapping = {
        service.pickup_column: "pickup_datetime",
        service.dropoff_column: "dropoff_datetime",
    }
    return raw_df.withColumnsRenamed(column_mapping).withColumn(
        "service_type", lit(service.label)
    )


def read_trips(spark: SparkSession, data_dir: str, *services: Service) -> DataFrame:
    """Read and union the raw trips of one or more services; see ``normalize_trips``."""
    return union_all(
        normalize_trips(read_table(spark, data_dir, service.table), service)
        for service in services
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, oldest first.

    Without ``files_per_batch``, each micro-batch reads all pending files, which is the most
    efficient way to process a backlog.
    """
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream."""
    # The file source requires a directory or glob; the braces let it read single-file tables too.
    return stream_files(spark, f"{data_dir}/{{{name}}}.parquet", TABLE_SCHEMAS[name])
