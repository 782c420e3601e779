"""CLI options shared across commands."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import SparkSession

from curbline.ingest.records import KEY_BUCKETS
from curbline.schemas import SERVICES, Schema
from curbline.sinks.database import CatalogDatabase, Database, JdbcDatabase
from curbline.sinks.warehouse import Warehouse
from curbline.sources.csv_files import CsvDelivery, open_csv_files

PASSWORD_ENV_VAR = "CURBLINE_DB_PASSWORD"
SERVICES_BY_NAME = {service.name: service for service in SERVICES}

Handler = Callable[[SparkSession, Namespace], int | None]
"""A command handler. Returns an exit status, with None meaning success."""


class Commands(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: str) -> ArgumentParser:
        """Add a subcommand."""


def add_command(subparsers: Commands, name: str, handler: Handler) -> ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    return parser


def add_trip_file_options(parser: ArgumentParser) -> None:
    """Add the options used by ``open_trip_files``."""
    parser.add_argument(
        "--trips",
        nargs="+",
        required=True,
        help="plain or gzip CSV files, folders or globs",
    )
    parser.add_argument(
        "--quoted", action="store_true", help="fields may stand in double quotes"
    )


def open_trip_files(
    spark: SparkSession,
    args: Namespace,
    expected: Schema | None,
    numbered: bool = False,
) -> AbstractContextManager[CsvDelivery]:
    """Open the CSV files specified by ``--trips``."""
    return open_csv_files(
        spark, args.trips, numbered, quoted=args.quoted, expected=expected
    )


def add_zone_file_option(parser: ArgumentParser, required: bool = True) -> None:
    """Add ``--zones``, the path to the zone lookup file."""
    parser.add_argument(
        "--zones", required=required, help="the zone lookup, as CSV or .parquet"
    )


def add_buckets_option(parser: ArgumentParser) -> None:
    """Add ``--buckets``, the number of buckets in a keyed table."""
    parser.add_argument(
        "--buckets",
        type=int,
        default=KEY_BUCKETS,
        help="a merge rewrites those that it touches",
    )


def add_warehouse_options(parser: ArgumentParser) -> None:
    """Add the options used by ``open_warehouse``."""
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--schema", default="curbline", help="the catalog schema of the tables"
    )


def open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse specified by ``--warehouse`` and ``--schema``."""
    return Warehouse(spark, args.schema, args.warehouse)


def add_database_options(parser: ArgumentParser) -> None:
    """Add the options used by ``open_database``."""
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--jdbc-url", help="the database to load")
    target_group.add_argument(
        "--warehouse", help="load catalog tables in this folder instead"
    )
    parser.add_argument("--schema", default="curbline", help="created if it is missing")
    parser.add_argument("--user", help=f"the password is read from ${PASSWORD_ENV_VAR}")


def open_database(spark: SparkSession, args: Namespace) -> Database:
    """Open the catalog or JDBC database specified by the CLI options."""
    if args.warehouse:
        return CatalogDatabase(open_warehouse(spark, args))
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return JdbcDatabase(spark, args.jdbc_url, args.schema, properties)
