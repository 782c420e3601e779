"""Time interval operators that avoid pairwise comparisons."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    negative,
    stack,
    struct,
    when,
)

from curbline.functions.times import day_of, epoch_seconds, midnight


def daily_peak_overlap(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Compute peak concurrency (``peak``) and its earliest time (``peak_at``) per key and ``day``.

    Concurrency is measured at interval starts. Intervals are half-open, ``[start, end)``, and must
    have a positive duration of at most 24 hours.

    Uses a sweep line: each interval emits +1 at its start and -1 at its end, plus another +1 at
    midnight if it crosses into the next day, which makes days independent. Deltas are summed per
    timestamp before the shuffle, so a day's running total covers at most one row per second.
    """
    day_boundary = midnight(day_of(end))
    starts = (col(start), lit(1), lit(True))
    ends = (col(end), lit(-1), lit(False))
    carryovers = (when(day_boundary > col(start), day_boundary), lit(1), lit(False))
    events = stack(lit(3), *starts, *ends, *carryovers).alias(
        "instant", "step", "is_start"
    )
    deltas = (
        intervals.select(key, events)
        .filter(isnotnull("instant"))
        .groupBy("instant", key)
        .agg(F.sum("step").alias("step"), bool_or("is_start").alias("is_start"))
        .withColumn("day", day_of("instant"))
    )
    running_window = (
        Window.partitionBy("day", key)
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peak_sort_key = struct(negative("level"), "instant")
    return (
        deltas.withColumn("level", F.sum("step").over(running_window))
        .filter("is_start")
        .groupBy("day", key)
        .agg(
            F.max("level").alias("peak"),
            F.min(peak_sort_key)["instant"].alias("peak_at"),
        )
        .select(key, "day", "peak", "peak_at")
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    weight: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing weights.

    A point event is a zero-length interval. The output can be merged again with new intervals,
    which allows incremental updates from a stream.

    Intervals that start in the same ``max_gap``-wide time bucket always merge, so they are
    aggregated before the shuffle. This leaves at most one row per key and bucket, regardless of
    the number of events.
    """
    time_bucket = floor(epoch_seconds(start) / max_gap.total_seconds()).alias("slot")
    merge_aggs = (
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.sum(weight).alias(weight),
    )
    window = Window.partitionBy(key).orderBy("slot")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket)
        .agg(*merge_aggs)
        .withColumn("after_gap", col(start) > previous_max_end + max_gap)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(key, "run")
        .agg(*merge_aggs)
        .drop("run")
    )
