"""CLI commands for publishing and consuming streams."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbline.cli import options
from curbline.cli.options import Commands, add_command
from curbline.schemas import (
    FEED_SCHEMA,
    GREEN_CSV_SCHEMA,
    JSON_RECORD_SCHEMA,
    PERSON_SCHEMA,
)
from curbline.sinks.topics import FolderTopic, KafkaTopic, Topic
from curbline.sources.csv_files import read_zone_file
from curbline.sources.tables import stream_files
from curbline.streaming import feed_views, feed_windows, messages
from curbline.streaming.runner import StreamJob
from curbline.streaming.upserts import upsert_records


def _show_ranking(ranking: DataFrame) -> None:
    ranking.show(truncate=False)


MESSAGE_JOBS = {
    "parse": messages.parse_trips,
    "dead-letters": messages.route_dead_letters,
    "dedup": messages.drop_resent,
    "popular-destinations": partial(
        messages.rank_destinations_on_arrival, emit=_show_ranking
    ),
    "destination-windows": messages.count_by_send_time,
}
FEED_JOBS = {
    "table": feed_views.accumulate,
    "dropoff-windows": feed_windows.maintain_dropoff_windows,
    "busy-spells": feed_windows.maintain_busy_spells,
}
FEED_JOBS_WITH_ZONES = {
    "pair-stats": partial(
        feed_views.maintain_pair_stats, anomaly_factor=feed_views.ANOMALY_FACTOR
    ),
    "latest-dropoffs": feed_views.maintain_latest_dropoffs,
    "busiest-zones": feed_views.maintain_busiest_zones,
    "borough-pickups": feed_windows.maintain_borough_pickups,
    "hourly-revenue": feed_windows.maintain_hourly_revenue,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish trips from green CSV files as JSON messages."""
    with options.open_trip_files(spark, args, GREEN_CSV_SCHEMA) as files:
        messages.publish_trips(spark, files, _open_topic(args))


def consume(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the trip topic, from the beginning or from its last checkpoint."""
    warehouse = options.open_warehouse(spark, args)
    _run_job(
        MESSAGE_JOBS[args.job](_open_topic(args).subscribe(spark), warehouse), args
    )


def watch_feed(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the live trip feed."""
    feed_df = stream_files(spark, args.folder, FEED_SCHEMA, args.files_per_batch)
    warehouse = options.open_warehouse(spark, args)
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](feed_df, warehouse)
    elif args.zones:
        job = FEED_JOBS_WITH_ZONES[args.job](
            feed_df, read_zone_file(spark, args.zones), warehouse
        )
    else:
        raise SystemExit(f"The job {args.job} needs --zones.")
    _run_job(job, args)


def watch_people(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of person records into a table."""
    records_df = stream_files(
        spark, args.folder, JSON_RECORD_SCHEMA, args.files_per_batch
    )
    warehouse = options.open_warehouse(spark, args)
    _run_job(
        upsert_records(
            records_df, PERSON_SCHEMA, "id", warehouse, args.table, args.buckets
        ),
        args,
    )


def _open_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic)
    return FolderTopic(args.folder, args.topic)


def _run_job(job: StreamJob, args: Namespace) -> None:
    if args.follow:
        job.follow(args.follow)
    else:
        job.drain()


def _add_topic_options(parser: ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument("--folder", help="a folder that stands in for the topic")
    parser.add_argument("--topic", default=messages.TRIP_TOPIC)


def _add_file_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="the folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that are waiting"
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep running, with a batch every '10 seconds' or so; by default, catch up and stop",
    )
    options.add_warehouse_options(parser)


def add_commands(subparsers: Commands) -> None:
    """Register the streaming subcommands."""
    parser = add_command(subparsers, "publish", publish)
    options.add_trip_file_options(parser)
    _add_topic_options(parser)

    parser = add_command(subparsers, "consume", consume)
    parser.add_argument("job", choices=MESSAGE_JOBS)
    _add_topic_options(parser)
    _add_run_options(parser)

    parser = add_command(subparsers, "watch-feed", watch_feed)
    parser.add_argument("job", choices=[*FEED_JOBS, *FEED_JOBS_WITH_ZONES])
    _add_file_stream_options(parser)
    options.add_zone_file_option(parser, required=False)
    _add_run_options(parser)

    parser = add_command(subparsers, "watch-people", watch_people)
    _add_file_stream_options(parser)
    parser.add_argument("--table", default="people_merged")
    options.add_buckets_option(parser)
    _add_run_options(parser)
