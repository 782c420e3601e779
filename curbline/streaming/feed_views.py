"""Materialized views over the full live trip feed: raw records, route stats and latest trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, try_divide

from curbline.functions.times import seconds_between
from curbline.operators.joins import join_zones
from curbline.operators.ranking import rows_at_max, top_k, with_rank
from curbline.schemas import YELLOW
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.warehouse import Warehouse
from curbline.streaming.runner import StreamJob, foreach_batch_job

TRIP_DATA = "trip_data"
PAIR_STATS = "trips_stats"
DURATION_ANOMALIES = "duration_anomalies"
LATEST_DROPOFFS = "latest_dropoff_time"
BUSIEST_ZONES = "busiest_zones"

ANOMALY_FACTOR = 10

_PICKUP = YELLOW.pickup_column
_DROPOFF = YELLOW.dropoff_column


def accumulate(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append every record to ``trip_data``. Readers see only committed batches."""
    location = warehouse.folder / TRIP_DATA
    warehouse.folder.make(TRIP_DATA)
    warehouse.replace_external_table(TRIP_DATA, location, feed.schema)
    # Invalidate the empty file listing that the session cached when the table was created.
    warehouse.refresh(TRIP_DATA)
    writer = feed.writeStream.format("parquet").options(
        path=location, checkpointLocation=warehouse.checkpoint_location(TRIP_DATA)
    )
    return StreamJob(feed.sparkSession, (writer,))


def compute_pair_stats(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip durations and counts by pickup and dropoff zone name (batch or streaming)."""
    return (
        join_zones(feed, zones, pickup="pulocationid", dropoff="dolocationid")
        .withColumn("seconds", seconds_between(_PICKUP, _DROPOFF))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            F.min("seconds").alias("min_trip_seconds"),
            F.max("seconds").alias("max_trip_seconds"),
            count("*").alias("count_trips"),
            count("seconds").alias("timed_trips"),
            F.sum("seconds").alias("total_seconds"),
        )
        .withColumn("avg_trip_seconds", try_divide("total_seconds", "timed_trips"))
    )


def slowest_pairs(stats: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` zone pairs with the highest mean trip duration."""
    pairs_with_duration = stats.filter(isnotnull("avg_trip_seconds"))
    return top_k(
        pairs_with_duration,
        [desc("avg_trip_seconds"), "pickup_zone", "dropoff_zone"],
        k,
    )


def anomalous_pairs(stats: DataFrame, factor: int = ANOMALY_FACTOR) -> DataFrame:
    """Return zone pairs with a positive mean duration and a maximum at least ``factor`` times it.

    The comparison uses integer arithmetic so rounding cannot exclude a pair at the threshold.
    """
    max_seconds = col("max_trip_seconds").cast("decimal(19,0)")
    total_seconds = col("total_seconds").cast("decimal(19,0)")
    return stats.filter(
        (total_seconds > 0)
        & (max_seconds * col("timed_trips") >= total_seconds * factor)
    )


def maintain_pair_stats(
    feed: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    anomaly_factor: int | None = None,
) -> StreamJob:
    """Maintain ``trips_stats`` and, if ``anomaly_factor`` is set, ``duration_anomalies``.

    State is bounded to one row per zone pair, regardless of how long the stream runs.
    """
    stats_table = SnapshotTable(warehouse, PAIR_STATS)
    anomalies_table = SnapshotTable(warehouse, DURATION_ANOMALIES)

    def process_batch(stats: DataFrame, _batch_id: int) -> None:
        stats_table.replace(stats)
        if anomaly_factor:
            anomalies_table.replace(anomalous_pairs(stats_table.read(), anomaly_factor))

    return foreach_batch_job(
        compute_pair_stats(feed, zones),
        warehouse,
        PAIR_STATS,
        process_batch,
        "complete",
    )


def maintain_latest_dropoffs(
    feed: DataFrame, zones: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain ``latest_dropoff_time``: the zone of every trip tied for the latest dropoff.

    The maximum timestamp never decreases, so only the rows tied for it are retained. They are
    stored in a separate state table because trips with no matching zone also advance the maximum.
    """
    state_table = SnapshotTable(warehouse, f"{LATEST_DROPOFFS}_rows")
    output_table = SnapshotTable(warehouse, LATEST_DROPOFFS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.update(
            batch_df, lambda dropoffs: rows_at_max(dropoffs, _DROPOFF), batch_id
        )
        enriched_df = join_zones(state_table.read(), zones, taxi="dolocationid")
        output_table.replace(
            enriched_df.select("taxi_zone", col(_DROPOFF).alias("latest_dropoff_time"))
        )

    return foreach_batch_job(
        feed.select("dolocationid", _DROPOFF), warehouse, LATEST_DROPOFFS, process_batch
    )


def maintain_busiest_zones(
    feed: DataFrame,
    zones: DataFrame,
    warehouse: Warehouse,
    horizon: timedelta = timedelta(hours=17),
) -> StreamJob:
    """Maintain ``busiest_zones``: zones ranked by pickups within ``horizon`` of the latest pickup.

    The lookback window only moves forward, so older pickups can be evicted. State holds one count
    per second and location, so its size does not grow with trip volume.
    """
    state_table = SnapshotTable(warehouse, f"{BUSIEST_ZONES}_pickups")
    output_table = SnapshotTable(warehouse, BUSIEST_ZONES)

    def aggregate_recent_pickups(pickups: DataFrame) -> DataFrame:
        recent_df = pickups.filter(
            col(_PICKUP) > pickups.agg(F.max(_PICKUP) - horizon).scalar()
        )
        return recent_df.groupBy(_PICKUP, "pulocationid").agg(
            F.sum("trips").alias("trips")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.update(batch_df, aggregate_recent_pickups, batch_id)
        enriched_df = join_zones(state_table.read(), zones, pickup="pulocationid")
        zone_totals = enriched_df.groupBy("pickup_zone").agg(
            F.sum("trips").alias("count_trips")
        )
        output_table.replace(
            with_rank(zone_totals, [desc("count_trips"), "pickup_zone"])
        )

    pickup_events = feed.select(_PICKUP, "pulocationid", lit(1).alias("trips"))
    return foreach_batch_job(pickup_events, warehouse, BUSIEST_ZONES, process_batch)


def top_zones(warehouse: Warehouse, k: int = 3) -> DataFrame:
    """Return the ``k`` busiest zones as of the last batch."""
    return top_k(warehouse.table(BUSIEST_ZONES), ["place"], k)
