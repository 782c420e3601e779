"""Command-line interface with one subcommand per scheduled or manually run job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from curbline.cli import loads, models, reports, streams
from curbline.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "curbline", description="Load, model, test and report on trip records."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (loads, models, streams, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    spark = build_session(f"curbline {args.command}", args.master)
    return args.handler(spark, args) or 0
