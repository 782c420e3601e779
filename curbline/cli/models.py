"""CLI commands for building the warehouse models."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.cli import options
from curbline.cli.options import Commands, add_command
from curbline.operators.joins import union_all
from curbline.plans.build import MODELS, STAGING_MODELS, RawTableReader, build_models
from curbline.plans.compare import compare_builds
from curbline.plans.marts import RevenueMart
from curbline.plans.stored_views import store_staging_view
from curbline.schemas import SERVICES, TAXIS
from curbline.sinks.warehouse import Warehouse
from curbline.sources.csv_files import read_zone_file
from curbline.sources.tables import normalize_trips, read_table
from curbline.storage import unique_name


def build(spark: SparkSession, args: Namespace) -> int:
    """Build and test the models. Exit with status 1 if any test reports an error."""
    warehouse = options.open_warehouse(spark, args)
    result = build_models(
        warehouse, _load_raw_tables(spark, args), args.select, args.test_run
    )
    for service, model in zip(SERVICES, STAGING_MODELS, strict=True):
        if args.raw_schema and model.name in result.models:
            row_limit = model.row_cap if args.test_run else None
            store_staging_view(
                warehouse, service, f"{args.raw_schema}.{service.table}", row_limit
            )
    result.summary().show(truncate=False)
    return 0 if result.passed else 1


def refresh_revenue(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the revenue mart for the months affected by new deliveries."""
    read_raw = _load_raw_tables(spark, args)
    mart = RevenueMart(options.open_warehouse(spark, args))
    trips_df = union_all(normalize_trips(read_raw(taxi.table), taxi) for taxi in TAXIS)
    if args.since and mart.table.exists:
        mart.refresh(
            trips_df,
            trips_df.filter(col("file_month") >= args.since),
            read_raw("zone_lookup"),
        )
    else:
        mart.rebuild(trips_df, read_raw("zone_lookup"))


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare a model across two warehouses and show the rows that differ."""
    old_df, new_df = (
        Warehouse(spark, unique_name("build"), path).table(args.model)
        for path in (args.old, args.new)
    )
    compare_builds(old_df, new_df, args.key, args.ignore, args.show).show(
        args.rows, truncate=False
    )


def _load_raw_tables(spark: SparkSession, args: Namespace) -> RawTableReader:
    def read_raw(table_name: str) -> DataFrame:
        if table_name == "zone_lookup" and args.zones:
            return read_zone_file(spark, args.zones)
        if args.data:
            return read_table(spark, args.data, table_name)
        return spark.table(f"{args.raw_schema}.{table_name}")

    return read_raw


def _add_raw_table_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="a folder with the raw tables as <name>.parquet"
    )
    source_group.add_argument(
        "--raw-schema", help="a catalog schema with the raw tables"
    )
    options.add_zone_file_option(parser, required=False)


def add_commands(subparsers: Commands) -> None:
    """Register the model subcommands."""
    parser = add_command(subparsers, "build", build)
    _add_raw_table_options(parser)
    parser.add_argument(
        "--select",
        nargs="+",
        choices=[model.name for model in MODELS],
        metavar="MODEL",
        help="only these and the models they read: %(choices)s",
    )
    parser.add_argument(
        "--test-run", action="store_true", help="cap the staging views' rows"
    )
    options.add_warehouse_options(parser)

    parser = add_command(subparsers, "refresh-revenue", refresh_revenue)
    _add_raw_table_options(parser)
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first new file_month; without it, rebuild",
    )
    options.add_warehouse_options(parser)

    parser = add_command(subparsers, "compare", compare)
    parser.add_argument("--old", required=True, help="the folder of one warehouse")
    parser.add_argument("--new", required=True, help="the folder of the other")
    parser.add_argument("--model", required=True)
    parser.add_argument(
        "--key", nargs="+", required=True, help="the columns that identify a row"
    )
    parser.add_argument(
        "--ignore", nargs="+", default=[], help="columns that may differ"
    )
    parser.add_argument(
        "--show", nargs="+", default=[], help="columns to show from both builds"
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to show")
