"""Helpers for writing streams to tables and running streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.session import small_split_settings, session_settings
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.warehouse import Warehouse
from curbline.storage import cached

# For state too large for memory: RocksDB stores it on disk and each batch uploads only a changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that run together. If one fails, all are stopped.

    Queries start with ``settings`` applied on top of the session config. Stateful queries keep
    the shuffle partition count from their first run.
    """

    spark: SparkSession
    writers: tuple[DataStreamWriter, ...]
    settings: Mapping[str, str] = field(default_factory=dict)

    def together_with(self, other: Self) -> Self:
        """Return a job that combines the queries and settings of both jobs."""
        settings = {**self.settings, **other.settings}
        return type(self)(self.spark, self.writers + other.writers, settings)

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        with self.running(availableNow=True) as queries:
            _await_all(queries)

    def follow(self, trigger_interval: str = "10 seconds") -> None:
        """Process new input on a processing-time trigger until interrupted."""
        with self.running(processingTime=trigger_interval) as queries:
            _await_all(queries)

    @contextmanager
    def running(self, **trigger_options: bool | str) -> Iterator[list[StreamingQuery]]:
        """Start the queries with the given Spark trigger and stop them on context exit."""
        with small_split_settings(self.spark), ExitStack() as stack:
            queries = []
            with session_settings(self.spark, self.settings):
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger_options).start())
                    stack.callback(queries[-1].stop)
            yield queries


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, polling each so that any failure is raised promptly."""
    while queries:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]


def foreach_batch_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that passes each micro-batch and its batch ID to ``batch_handler``.

    After a restart, the last batch may be replayed with the same ID. Streaming aggregations
    require an ``output_mode`` of "update" or "complete".
    """
    writer = (
        stream_df.writeStream.queryName(f"{warehouse.schema}.{query_name}")
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_location(query_name))
        .foreachBatch(batch_handler)
    )
    return StreamJob(stream_df.sparkSession, (writer,))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Flatten Spark's ``window`` struct into leading ``window_start``, ``window_end`` columns."""
    bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    return df.select(*bounds, "*").drop("window")


def merge_batch_totals(
    table: SnapshotTable, totals_df: DataFrame, key_cols: Sequence[str], batch_id: int
) -> None:
    """Add a micro-batch's totals to the stored totals exactly once.

    Use this for windows with unbounded lateness. No watermark can close them, so Spark would
    retain state for every window indefinitely. Here, old windows are stored in the table and
    read only when a late row falls in their partition.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in totals_df.columns if name not in key_cols
    ]
    # Cache for the second pass that finds the partitions to update; a new table skips that pass.
    with cached(totals_df) if table.exists else nullcontext():
        table.update(
            totals_df, lambda df: df.groupBy(*key_cols).agg(*sum_exprs), batch_id
        )
