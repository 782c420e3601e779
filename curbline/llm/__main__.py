"""Run one corpus query on a data directory: ``python -m curbline.llm QUERY --data FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from curbline.llm import queries
from curbline.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.target_likeness,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.token_export,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and show its first rows, or write the full result as Parquet."""
    parser = ArgumentParser(
        prog="python -m curbline.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="a folder with the corpus tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(f"curbline {args.query.__name__}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
