"""CLI command for running a named query against the raw tables in a data directory."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import queries as analytics
from curbline.cli.options import Commands, add_command
from curbline.ingest import queries as ingest
from curbline.learning import queries as learning
from curbline.plans import queries as plans
from curbline.quality import queries as quality
from curbline.streaming import queries as streaming

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, ingest, quality, analytics, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory and show the result or write it to Parquet."""
    query = QUERIES[args.query]
    query_kwargs = {
        param.name: getattr(args, param.name) for param in _get_query_options(query)
    }
    result_df = query(spark, args.data, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    """Return the query's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def add_commands(subparsers: Commands) -> None:
    """Register ``run``, with one subcommand per query and one option per query parameter."""
    run_parser = add_command(subparsers, "run", run_query)
    query_subparsers = run_parser.add_subparsers(
        dest="query", metavar="QUERY", required=True
    )
    for name, query in QUERIES.items():
        parser = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        parser.add_argument(
            "--data", required=True, help="a folder with the raw tables"
        )
        parser.add_argument("--output", help="a new folder for the result, as Parquet")
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
        for param in _get_query_options(query):
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_OPTION_TYPES.get(param.annotation, str),
                default=param.default,
                help="default: %(default)s",
            )
