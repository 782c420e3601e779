"""Spark session configuration.

The library works in any session: it stores timestamps as ``timestamp_ntz`` and never relies on the
session's time zone or ANSI mode. ``build_session`` only adds performance defaults.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "curbline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if previous_settings[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_settings[key])


def many_partitions_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune writes and file listing for datasets where per-partition overhead dominates.

    Spark would otherwise coalesce hundreds of small partitions into one write task, and launch
    one listing task per partition directory.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            core_count(spark)
        ),
    }
    return session_settings(spark, settings)


def small_split_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split small inputs into several tasks per core; large inputs are unaffected.

    Loading one contiguous range of a file, or a batch of a few megabytes of compressed text, would
    otherwise leave most cores idle.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.files.minPartitionNum": str(4 * core_count(spark)),
    }
    return session_settings(spark, settings)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
