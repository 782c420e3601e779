"""Streaming queries that process all available rows of a stored table and return the result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from curbline.ingest.monthly_loads import (
    list_delivery_months,
    select_month_files,
    find_undated_files,
)
from curbline.schemas import GREEN, PERSON_SCHEMA
from curbline.sinks.topics import FolderTopic
from curbline.sinks.warehouse import Warehouse
from curbline.sources.tables import read_csv_archive, read_zones, stream_table
from curbline.storage import new_folder
from curbline.streaming import feed_views, feed_windows, live_ranking
from curbline.streaming.upserts import upsert_records

log = logging.getLogger(__name__)

_PAIR_COLUMNS = (
    "pickup_zone",
    "dropoff_zone",
    "min_trip_seconds",
    "max_trip_seconds",
    "avg_trip_seconds",
    "count_trips",
)


def _open_stream_and_warehouse(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, Warehouse]:
    return stream_table(spark, data_dir, table), Warehouse.for_run(spark, table)


def stream_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live feed to a table that can be queried during ingestion."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_views.accumulate(feed_df, warehouse).drain()
    trips_df = warehouse.table(feed_views.TRIP_DATA)
    log.info("%s holds %d rows.", feed_views.TRIP_DATA, trips_df.count())
    return trips_df


def stream_zone_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the min, max and average trip duration per (pickup, dropoff) zone pair."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_views.maintain_pair_stats(
        feed_df, read_zones(spark, data_dir), warehouse
    ).drain()
    return warehouse.table(feed_views.PAIR_STATS).select(*_PAIR_COLUMNS)


def stream_slowest_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone pair with the highest average trip duration in the pair statistics."""
    return feed_views.slowest_pairs(stream_zone_pair_stats(spark, data_dir))


def stream_duration_anomalies(
    spark: SparkSession, data_dir: str, factor: int = feed_views.ANOMALY_FACTOR
) -> DataFrame:
    """Maintain the zone pairs whose max trip duration is at least ``factor`` times their mean."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_views.maintain_pair_stats(
        feed_df, read_zones(spark, data_dir), warehouse, factor
    ).drain()
    return warehouse.table(feed_views.DURATION_ANOMALIES).select(*_PAIR_COLUMNS)


def stream_latest_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dropoff zones of the trips with the latest dropoff time."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_views.maintain_latest_dropoffs(
        feed_df, read_zones(spark, data_dir), warehouse
    ).drain()
    return warehouse.table(feed_views.LATEST_DROPOFFS)


def stream_busiest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in the 17 hours up to the latest pickup, and log the top three."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_views.maintain_busiest_zones(
        feed_df, read_zones(spark, data_dir), warehouse
    ).drain()
    for zone in feed_views.top_zones(warehouse).collect():
        log.info("%d. %s: %d pickups.", zone.place, zone.pickup_zone, zone.count_trips)
    return warehouse.table(feed_views.BUSIEST_ZONES)


def stream_dropoff_windows_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs per zone in five-minute tumbling windows, quarantining late records."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_windows.maintain_dropoff_windows(feed_df, warehouse).drain()
    return warehouse.table(feed_windows.DROPOFF_WINDOWS)


def stream_sliding_borough_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pickup counts per borough in one-hour windows that slide every 15 minutes."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_windows.maintain_borough_pickups(
        feed_df, read_zones(spark, data_dir), warehouse
    ).drain()
    return warehouse.table(feed_windows.BOROUGH_PICKUPS)


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly revenue per pickup zone from deduplicated trips."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_windows.maintain_hourly_revenue(
        feed_df, read_zones(spark, data_dir), warehouse
    ).drain()
    return warehouse.table(feed_windows.HOURLY_REVENUE)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, closing a session after a gap of more than ten minutes."""
    feed_df, warehouse = _open_stream_and_warehouse(spark, data_dir, "yellow_feed")
    feed_windows.maintain_busy_spells(feed_df, warehouse).drain()
    return warehouse.table(feed_windows.ZONE_SESSIONS)


def stream_people_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of person records. An older record never overwrites a newer one."""
    records_df, warehouse = _open_stream_and_warehouse(
        spark, data_dir, "people_records"
    )
    updates_df = records_df.select("payload", "load_no", "record_no")
    upsert_records(updates_df, PERSON_SCHEMA, "id", warehouse, "people_merged").drain()
    return warehouse.table("people_merged")
