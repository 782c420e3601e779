"""CLI commands for ingesting source files."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, lit

from curbline.cli import options
from curbline.cli.options import SERVICES_BY_NAME, Commands, add_command
from curbline.functions.columns import snake_case
from curbline.ingest import csv_loads, lake, monthly_loads
from curbline.ingest.records import HistoryTable, KeyedTable
from curbline.ingest.trip_merge import MergedTrips
from curbline.quality import csv_checks
from curbline.schemas import (
    FHV_CSV_SCHEMA,
    GREEN_CSV_SCHEMA,
    PARTITION_DATE,
    TAXIS,
    to_ddl,
)
from curbline.sinks.appends import AppendTable
from curbline.sinks.compaction import ROWS_PER_FILE, PartitionedDataset
from curbline.sources.csv_files import read_zone_file
from curbline.sources.json_records import discover_columns, read_json_lines
from curbline.sources.tables import normalize_trips


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database's green trip and zone tables with data from CSV files."""
    database = options.open_database(spark, args)
    with options.open_trip_files(
        spark, args, None if args.infer_types else GREEN_CSV_SCHEMA
    ) as files:
        csv_loads.ingest_trips(
            spark, files, args.zones, database, args.table, args.infer_types
        )


def etl(spark: SparkSession, args: Namespace) -> None:
    """Run the daily ETL: clean and validate green CSV trips, then write a dataset and a table."""
    database = options.open_database(spark, args)
    with options.open_trip_files(spark, args, GREEN_CSV_SCHEMA) as files:
        csv_loads.run_green_etl(spark, files, args.lake, database, args.allowed_vendors)


def load_month(spark: SparkSession, args: Namespace) -> None:
    """Load or reload one delivery month of green CSV files into a date-partitioned dataset."""
    with options.open_trip_files(spark, args, GREEN_CSV_SCHEMA) as files:
        monthly_loads.load_month(files, args.month, args.dataset)


def convert_fhv(spark: SparkSession, args: Namespace) -> None:
    """Convert for-hire CSV files to typed Parquet files of roughly equal size."""
    with options.open_trip_files(spark, args, FHV_CSV_SCHEMA) as files:
        csv_loads.convert_for_hire_files(spark, files, args.output, args.file_count)


def csv_to_mart(spark: SparkSession, args: Namespace) -> None:
    """Load green CSV files into a raw table and build the monthly revenue table."""
    warehouse = options.open_warehouse(spark, args)
    with options.open_trip_files(spark, args, GREEN_CSV_SCHEMA) as files:
        csv_loads.load_revenue_from_csv(
            warehouse, files, read_zone_file(spark, args.zones)
        )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load valid green CSV rows as trips and quarantine the rest with their rejection reasons."""
    warehouse = options.open_warehouse(spark, args)
    with options.open_trip_files(spark, args, GREEN_CSV_SCHEMA, numbered=True) as files:
        csv_checks.quarantine_lines(files, GREEN_CSV_SCHEMA, warehouse, args.table)


def inspect_csv(spark: SparkSession, args: Namespace) -> None:
    """Show each CSV file's inferred column types, or a column profile across all files."""
    build_report = (
        csv_checks.profile_columns if args.profile else csv_checks.infer_column_types
    )
    with options.open_trip_files(spark, args, expected=None) as files:
        report_df = build_report(files)
        report_df.orderBy(report_df.columns).show(args.rows, truncate=False)


def land(spark: SparkSession, args: Namespace) -> None:
    """Land a service's monthly Parquet files in the lake and list all landed months."""
    service = SERVICES_BY_NAME[args.service]
    lake.land_files(spark, args.source, service, args.year, args.lake, args.conform)
    lake.summarize_landed_months(spark, service, args.lake).orderBy(
        desc("file_month")
    ).show(truncate=False)


def publish_year(spark: SparkSession, args: Namespace) -> None:
    """Publish a year of landed data as external, managed and partitioned tables."""
    service = SERVICES_BY_NAME[args.service]
    warehouse = options.open_warehouse(spark, args)
    lake.publish_year(warehouse, args.lake, service, args.year)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a partitioned dataset's small files into larger, sorted files."""
    schema_ddl = to_ddl(dict(spark.read.parquet(args.dataset).dtypes))
    dataset = PartitionedDataset(spark, args.dataset, schema_ddl, args.partition_by)
    print(f"Compacted {dataset.compact(args.cluster_by, args.rows_per_file)} folders.")


def merge_trips(spark: SparkSession, args: Namespace) -> None:
    """Upsert a monthly Parquet file of taxi trips so that corrections replace the original rows."""
    service = SERVICES_BY_NAME[args.service]
    month = date.fromisoformat(f"{args.month}-01")
    source_df = spark.read.parquet(args.file).withColumn("file_month", lit(month))
    target = MergedTrips(
        options.open_warehouse(spark, args), f"merged_{service.name}_trips"
    )
    target.merge(
        normalize_trips(source_df, service), load_no=month.year * 100 + month.month
    )


def load_records(spark: SparkSession, args: Namespace) -> None:
    """Load JSON Lines records into a table, inferring its columns from the record keys."""
    warehouse = options.open_warehouse(spark, args)
    declared_types = (
        {args.key: args.key_type} if args.mode in ("merge", "history") else {}
    )
    records_df = discover_columns(read_json_lines(spark, args.records), declared_types)
    key_column = snake_case(args.key)
    match args.mode:
        case "replace":
            AppendTable(warehouse, args.table).replace(
                records_df.drop("record_no"), args.load_no
            )
        case "append":
            AppendTable(warehouse, args.table).append(
                records_df.drop("record_no"), args.load_no
            )
        case "merge":
            KeyedTable(warehouse, args.table, key_column, args.buckets).merge(
                records_df, args.load_no
            )
        case "history":
            HistoryTable(warehouse, args.table, key_column).apply(
                records_df, args.load_no
            )


def add_commands(subparsers: Commands) -> None:
    """Register the ingestion subcommands."""
    _add_csv_commands(subparsers)
    _add_parquet_commands(subparsers)

    parser = add_command(subparsers, "load-records", load_records)
    parser.add_argument(
        "--records", required=True, help="a file or folder of JSON lines"
    )
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--mode", required=True, choices=["replace", "append", "merge", "history"]
    )
    parser.add_argument(
        "--key", default="ID", help="as records spell it; for merge and history"
    )
    parser.add_argument("--key-type", default="bigint", choices=["bigint", "string"])
    options.add_buckets_option(parser)
    parser.add_argument(
        "--load-no",
        type=int,
        required=True,
        help="grows with each load; a retry repeats it",
    )
    options.add_warehouse_options(parser)


def _add_csv_commands(subparsers: Commands) -> None:
    parser = add_command(subparsers, "ingest", ingest)
    options.add_trip_file_options(parser)
    options.add_zone_file_option(parser)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--infer-types", action="store_true", help="for files with other columns"
    )
    options.add_database_options(parser)

    parser = add_command(subparsers, "etl", etl)
    options.add_trip_file_options(parser)
    parser.add_argument(
        "--lake", required=True, help="the folder that gets the dataset"
    )
    parser.add_argument(
        "--allowed-vendors", type=int, nargs="+", help="by default, those present"
    )
    options.add_database_options(parser)

    parser = add_command(subparsers, "load-month", load_month)
    options.add_trip_file_options(parser)
    parser.add_argument("--month", required=True, help="yyyy-MM, as in the file names")
    parser.add_argument("--dataset", required=True)

    parser = add_command(subparsers, "convert-fhv", convert_fhv)
    options.add_trip_file_options(parser)
    parser.add_argument("--output", required=True)
    parser.add_argument("--file-count", type=int, default=csv_loads.DEFAULT_FILE_COUNT)

    parser = add_command(subparsers, "csv-to-mart", csv_to_mart)
    options.add_trip_file_options(parser)
    options.add_zone_file_option(parser)
    options.add_warehouse_options(parser)

    parser = add_command(subparsers, "quarantine", quarantine)
    options.add_trip_file_options(parser)
    parser.add_argument("--table", default="green_trips")
    options.add_warehouse_options(parser)

    parser = add_command(subparsers, "inspect-csv", inspect_csv)
    options.add_trip_file_options(parser)
    parser.add_argument("--profile", action="store_true")
    parser.add_argument("--rows", type=int, default=100, help="how many rows to show")


def _add_parquet_commands(subparsers: Commands) -> None:
    parser = add_command(subparsers, "land", land)
    parser.add_argument("--source", required=True, help="the folder of delivered files")
    parser.add_argument("--service", required=True, choices=SERVICES_BY_NAME)
    parser.add_argument("--year", type=int, help="by default, all years")
    parser.add_argument(
        "--conform", action="store_true", help="cast to the declared columns"
    )
    parser.add_argument("--lake", required=True)

    parser = add_command(subparsers, "publish-year", publish_year)
    parser.add_argument("--lake", required=True)
    parser.add_argument("--service", required=True, choices=SERVICES_BY_NAME)
    parser.add_argument("--year", type=int, required=True)
    options.add_warehouse_options(parser)

    parser = add_command(subparsers, "compact", compact)
    parser.add_argument("--dataset", required=True)
    parser.add_argument("--partition-by", default=PARTITION_DATE)
    parser.add_argument("--cluster-by", nargs="+", default=["pulocationid"])
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    parser = add_command(subparsers, "merge-trips", merge_trips)
    parser.add_argument("--file", required=True)
    parser.add_argument(
        "--service", required=True, choices=[taxi.name for taxi in TAXIS]
    )
    parser.add_argument("--month", required=True, help="the delivery month, as yyyy-MM")
    options.add_warehouse_options(parser)
