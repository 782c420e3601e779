"""Streaming tests: output must match the reference SQL after each batch, restart and replay."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbline.schemas import TABLE_SCHEMAS
from curbline.session import session_settings
from curbline.sinks.warehouse import Warehouse
from curbline.sources.tables import read_zones, stream_files
from curbline.storage import unique_name
from curbline.streaming import feed_views, feed_windows, sql
from curbline.streaming.runner import foreach_batch_job
from tests import awkward_rows
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
)

FEED, TOPIC = "yellow_feed", "trip_messages"


class StreamReplay:
    """Test harness with a file source for one table and a warehouse that persists across jobs."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self._arrivals = folder / f"{table}.parquet"
        self._arrivals.mkdir()
        zones = create_arrow_table(TABLE_SCHEMAS["zone_lookup"], awkward_rows.ZONES)
        pq.write_table(zones, folder / "zone_lookup.parquet")
        self.zones = read_zones(spark, str(folder))
        self.restart()

    def restart(self):
        """Simulate a process restart by reopening the warehouse with an empty catalog."""
        self.warehouse = Warehouse(
            self.spark, unique_name("test"), f"{self.folder}/warehouse"
        )

    def stream(self):
        return stream_files(
            self.spark,
            str(self._arrivals),
            TABLE_SCHEMAS[self.table],
            files_per_batch=1,
        )

    def deliver(self, rows):
        path = self._arrivals / f"{len(list(self._arrivals.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(TABLE_SCHEMAS[self.table], rows), path)

    def forget_last_commit(self):
        """Delete each checkpoint's last commit to simulate a crash just after a batch write."""
        for commits_dir in self.folder.glob("warehouse/checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@dataclass(frozen=True)
class StreamCase:
    source: str
    job: Callable
    table: str
    expected: str
    needs_zones: bool = False
    view: Callable = lambda table: table

    def run(self, replay):
        zone_args = [replay.zones] if self.needs_zones else []
        self.job(replay.stream(), *zone_args, warehouse=replay.warehouse).drain()

    def check(self, replay):
        columns = connect_duckdb(replay.folder).sql(self.expected).columns
        result_df = self.view(replay.warehouse.table(self.table)).select(columns)
        assert_matches_sql(result_df, replay.folder, self.expected)


on_feed = partial(StreamCase, FEED)
with_zones = partial(StreamCase, FEED, needs_zones=True)


def make_trip(pickup="10:00:00", dropoff="10:01:00", start=1, end=2, received=None):
    times = {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "received_at": received or dropoff,
    }
    timestamps = {column: f"2022-03-07 {time}" for column, time in times.items()}
    return {**timestamps, "pulocationid": start, "dolocationid": end}


@pytest.fixture
def feed(spark, tmp_path):
    return StreamReplay(spark, tmp_path, FEED)


def test_accumulated_feed_is_queryable_with_sql(spark, feed):
    feed.deliver([make_trip(), make_trip()])
    feed_views.accumulate(feed.stream(), feed.warehouse).drain()
    assert_rows_equal(
        spark.sql(f"SELECT count(*) FROM {feed.warehouse.schema}.trip_data"), [(2,)]
    )


def test_newer_dropoff_in_unmatched_zone_clears_latest_dropoffs(feed):
    for batch, expected_count in [
        ([make_trip(), make_trip()], 2),
        ([make_trip(dropoff="11:00:00", end=99)], 0),
    ]:
        feed.deliver(batch)
        feed_views.maintain_latest_dropoffs(
            feed.stream(), feed.zones, feed.warehouse
        ).drain()
        assert (
            feed.warehouse.table(feed_views.LATEST_DROPOFFS).count() == expected_count
        )


def test_pickup_exactly_17_hours_before_latest_is_retracted(feed):
    feed.deliver([make_trip("01:00:00", start=2), make_trip("01:00:01")])
    feed.deliver([make_trip("18:00:00", start=99)])
    feed.deliver([make_trip("00:30:00", start=2), make_trip("09:00:00", start=3)])
    feed_views.maintain_busiest_zones(feed.stream(), feed.zones, feed.warehouse).drain()
    assert_rows_equal(feed_views.top_zones(feed.warehouse), [("Larkmoor Quay", 2, 1)])


def test_anomaly_is_flagged_at_threshold_and_retracted_below_it(feed):
    zero_duration_trip = make_trip(dropoff="10:00:00")
    long_trip = make_trip(dropoff="10:10:00")
    for batch, expected_count in [
        ([zero_duration_trip] * 9 + [long_trip], 1),
        ([long_trip], 0),
    ]:
        feed.deliver(batch)
        feed_views.maintain_pair_stats(
            feed.stream(), feed.zones, feed.warehouse, 10
        ).drain()
        assert (
            feed.warehouse.table(feed_views.DURATION_ANOMALIES).count()
            == expected_count
        )


def test_dropoffs_are_counted_or_rejected_without_streaming_state(feed):
    late_trip = make_trip(received="10:31:01")
    future_trip = make_trip("10:00", "23:00", received="10:40")
    feed.deliver(
        [make_trip(), make_trip(dropoff="10:31:00"), make_trip(dropoff="15:00:00")]
    )
    feed_windows.maintain_dropoff_windows(feed.stream(), feed.warehouse).drain()
    feed.deliver([make_trip(received="10:31:00"), late_trip, future_trip])
    job = feed_windows.maintain_dropoff_windows(feed.stream(), feed.warehouse)
    with job.running(availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()
    assert queries[0].lastProgress.stateOperators == []
    counts_df = feed.warehouse.table(feed_windows.DROPOFF_WINDOWS).orderBy(
        "window_start"
    )
    assert [row.trips for row in counts_df.collect()] == [2, 1, 1]
    assert feed.warehouse.table(feed_windows.REJECTED_RECORDS).count() == 2


def test_state_store_uses_configured_shuffle_partitions(spark, feed):
    feed.deliver([make_trip()])
    job = feed_views.maintain_pair_stats(feed.stream(), feed.zones, feed.warehouse)
    shuffle_conf = {"spark.sql.shuffle.partitions": "3"}
    with session_settings(spark, shuffle_conf), job.running(availableNow=True) as (
        query,
    ):
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_late_pickup_merges_sessions_across_midnight_without_rewriting_others(feed):
    def process_pickups(*times):
        feed.deliver(
            [
                {"tpep_pickup_datetime": f"2022-03-{time}", "pulocationid": 1}
                for time in times
            ]
        )
        feed_windows.maintain_busy_spells(feed.stream(), feed.warehouse).drain()
        return feed.warehouse.table(feed_windows.ZONE_SESSIONS)

    original_files = set(
        process_pickups("01 12:00", "07 23:48", "08 00:05").inputFiles()
    )
    sessions_df = process_pickups("07 23:57")
    assert_rows_equal(sessions_df.select("trips"), [(1,), (3,)])
    assert (
        len(original_files) == 3
        and len(original_files & set(sessions_df.inputFiles())) == 1
    )


def test_query_failure_stops_other_queries_in_job(spark, feed):
    def fail_batch(_batch_df, _batch_id):
        raise OSError("The sink is full.")

    feed.deliver([make_trip()])
    healthy_job = feed_views.accumulate(feed.stream(), feed.warehouse)
    job = healthy_job.together_with(
        foreach_batch_job(feed.stream(), feed.warehouse, "doomed", fail_batch)
    )
    with pytest.raises(StreamingQueryException, match="The sink is full"):
        job.follow("1 second")
    assert spark.streams.active == []


@pytest.fixture
def topic(spark, tmp_path):
    replay = StreamReplay(spark, tmp_path, TOPIC)
    rows = awkward_rows.build_edge_case_tables()[TOPIC]
    replay.deliver(rows[:50])
    replay.deliver(rows[50:])
    return replay
