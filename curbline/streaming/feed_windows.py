"""Event-time aggregations of the live trip feed: tumbling, sliding and session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, window

from curbline.functions.numbers import exact_sum, finite_or_null
from curbline.functions.times import day_of, hour_start
from curbline.operators.intervals import merge_intervals
from curbline.operators.joins import join_zones, filter_known_zones
from curbline.schemas import FEED_SCHEMA, YELLOW
from curbline.sinks.appends import AppendTable
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.warehouse import Warehouse
from curbline.streaming.runner import (
    StreamJob,
    merge_batch_totals,
    foreach_batch_job,
    with_window_bounds,
)

DROPOFF_WINDOWS = "dropoff_windows"
REJECTED_RECORDS = "untimely_records"
BOROUGH_PICKUPS = "borough_pickups"
HOURLY_REVENUE = "hourly_zone_revenue"
ZONE_SESSIONS = "busy_spells"

_PICKUP = YELLOW.pickup_column
_DROPOFF = YELLOW.dropoff_column


def maintain_dropoff_windows(
    feed: DataFrame,
    warehouse: Warehouse,
    allowed_delay: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Maintain five-minute counts in ``dropoff_windows`` and route rejects to ``untimely_records``.

    A record is on time if it is received between its dropoff and ``allowed_delay`` later. The check
    depends only on the record, and windows are stored in the table rather than the state store, so
    every record is either counted or rejected regardless of batch order.
    """
    delay = col("received_at") - col(_DROPOFF)
    is_on_time = coalesce(delay.between(timedelta(0), allowed_delay), lit(False))
    table = SnapshotTable(warehouse, DROPOFF_WINDOWS, slice_by=day_of("window_start"))
    rejected_table = AppendTable(warehouse, REJECTED_RECORDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(window(_DROPOFF, "5 minutes"), "dolocationid")
        counts = with_window_bounds(grouped.agg(count("*").alias("trips")))
        merge_batch_totals(
            table, counts, ["window_start", "window_end", "dolocationid"], batch_id
        )

    dropoffs = feed.filter(is_on_time).select(_DROPOFF, "dolocationid")
    return foreach_batch_job(
        dropoffs, warehouse, DROPOFF_WINDOWS, process_batch
    ).together_with(
        foreach_batch_job(
            feed.filter(~is_on_time), warehouse, REJECTED_RECORDS, rejected_table.append
        )
    )


def maintain_borough_pickups(
    feed: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Maintain ``borough_pickups``: trip and passenger counts per borough and sliding window.

    ``length`` must be a multiple of ``slide``. Trips are pre-aggregated per slide interval, so only
    the partial aggregates are expanded into the overlapping windows.
    """
    table = SnapshotTable(warehouse, BOROUGH_PICKUPS, slice_by=day_of("window_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_totals = (
            join_zones(batch_df, filter_known_zones(zones), pickup="pulocationid")
            .withColumnRenamed("pickup_borough", "borough")
            .groupBy(window(_PICKUP, slide)["start"].alias("step"), "borough")
            .agg(
                count("*").alias("trips"), F.sum("passenger_count").alias("passengers")
            )
            .groupBy(window("step", length, slide), "borough")
            .agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
        )
        merge_key = ["window_start", "window_end", "borough"]
        merge_batch_totals(
            table, with_window_bounds(window_totals), merge_key, batch_id
        )

    pickups = feed.select(_PICKUP, "pulocationid", "passenger_count").fillna(
        0, "passenger_count"
    )
    return foreach_batch_job(pickups, warehouse, BOROUGH_PICKUPS, process_batch)


def maintain_hourly_revenue(
    feed: DataFrame, zones: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain ``hourly_zone_revenue`` using the same rules as the revenue mart.

    Trips are deduplicated by vendor and pickup time, keeping the earliest received however late
    duplicates arrive. They are partitioned by pickup date, and a batch recomputes only the affected
    dates. Each date has at most one trip per vendor and second, which bounds that work.
    """
    deduplicated_table = SnapshotTable(
        warehouse, f"{HOURLY_REVENUE}_trips", slice_by=day_of(_PICKUP)
    )
    output_table = SnapshotTable(
        warehouse, HOURLY_REVENUE, slice_by=day_of("revenue_hour")
    )
    dedup_key = [_PICKUP, "vendorid"]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dates = deduplicated_table.merge(
            batch_df, dedup_key, [name for name in FEED_SCHEMA if name not in dedup_key]
        )
        facts = join_zones(
            deduplicated_table.read(dates),
            filter_known_zones(zones),
            revenue="pulocationid",
            dropoff="dolocationid",
        )
        hourly_revenue = facts.groupBy(
            "revenue_zone", hour_start(_PICKUP).alias("revenue_hour")
        ).agg(count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
        output_table.replace(hourly_revenue, dates)

    finite_columns = {
        name: finite_or_null(name)
        for name, dtype in FEED_SCHEMA.items()
        if dtype == "double"
    }
    cleaned_df = feed.dropna(subset=dedup_key).withColumns(finite_columns)
    return foreach_batch_job(cleaned_df, warehouse, HOURLY_REVENUE, process_batch)


def maintain_busy_spells(
    feed: DataFrame, warehouse: Warehouse, max_gap: timedelta = timedelta(minutes=10)
) -> StreamJob:
    """Maintain ``busy_spells``: per-location sessions of pickups at most ``max_gap`` apart.

    The output table also serves as state. A late pickup that bridges two sessions merges them.
    Sessions are partitioned by start and end date, and a batch rewrites only the partitions within
    ``max_gap`` of its pickups.
    """
    columns = ("pulocationid", "first_pickup", "last_pickup", "trips")
    date_range = concat_ws("_", day_of("first_pickup"), day_of("last_pickup"))
    table = SnapshotTable(warehouse, ZONE_SESSIONS, slice_by=date_range)

    def find_affected_partitions(batch_df: DataFrame) -> set[str]:
        pickup = col("first_pickup")
        date_bounds = (
            day_of(ts).cast("string") for ts in (pickup - max_gap, pickup + max_gap)
        )
        batch_ranges = batch_df.select(*date_bounds).distinct().collect()
        return {
            f"{start}_{end}"
            for start, end in (name.split("_") for name in table.slices)
            if any(
                start <= batch_end and batch_start <= end
                for batch_start, batch_end in batch_ranges
            )
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_load(batch_id):
            affected_partitions = (
                find_affected_partitions(batch_df) if table.slices else None
            )
            sessions = merge_intervals(
                table.with_stored(batch_df, affected_partitions), *columns, max_gap
            )
            table.replace(sessions, affected_partitions, batch_id)

    valid_df = feed.dropna(subset=["pulocationid", _PICKUP])
    pickup_intervals = valid_df.select("pulocationid", _PICKUP, _PICKUP, lit(1)).toDF(
        *columns
    )
    return foreach_batch_job(pickup_intervals, warehouse, ZONE_SESSIONS, process_batch)
