"""File sinks: partitioned Parquet datasets and lossless CSV."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbline.functions.columns import quoted
from curbline.session import core_count, many_partitions_settings, session_settings
from curbline.sources.csv_files import QUOTED_CSV, read_quoted_csv
from curbline.storage import Folder, input_bytes

# Quoted values may span lines, so CSV files are not splittable. This limit keeps each file small.
CSV_ROWS_PER_FILE = 1_000_000

_LEAST_TASK_BYTES = 1 << 20
_MOST_TASK_BYTES = 256 << 20


@contextmanager
def partitioned_writer(
    rows: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer that produces a few well-sized files per partition, sorted by ``cluster_by``.

    Rows are rebalanced rather than repartitioned to handle skew: a small partition is written as
    one file by one task, while one larger than the input size per core is split across tasks.
    """
    spark = rows.sparkSession
    task_bytes = min(
        max(input_bytes(rows) // core_count(spark), _LEAST_TASK_BYTES), _MOST_TASK_BYTES
    )
    aqe_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
    rebalanced_df = rows.hint("rebalance", *partition_by)
    sorted_df = rebalanced_df.sortWithinPartitions(*partition_by, *cluster_by)
    with many_partitions_settings(spark), session_settings(spark, aqe_settings):
        yield sorted_df.write.format("parquet").partitionBy(*partition_by)


def overwrite_dataset(
    rows: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Overwrite an entire partitioned dataset with ``rows``.

    Existing data is replaced only after all new files are written, so a failed write loses no data.
    """
    folder = Folder(rows.sparkSession, location)
    file_glob = "*=*/" * len(partition_by) + "*.parquet"
    if not (old_files := set(folder.find(file_glob))):
        with partitioned_writer(rows, partition_by) as writer:
            writer.save(location, mode="overwrite", partitionOverwriteMode="static")
        return
    overwrite_partitions(rows, location, partition_by)
    for stale_partition in {
        path.rpartition("/")[0]
        for path in old_files.intersection(folder.find(file_glob))
    }:
        rows.drop(*partition_by).limit(0).write.parquet(
            folder / stale_partition, mode="overwrite"
        )


def overwrite_partitions(
    rows: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    with partitioned_writer(rows, partition_by) as writer:
        writer.save(location, mode="overwrite", partitionOverwriteMode="dynamic")


def read_dataset(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a partitioned dataset. The explicit schema allows reading an empty dataset."""
    with many_partitions_settings(spark):
        return spark.read.schema(schema).parquet(location)


def export_csv(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with UTF-8 CSV files with headers, and return the data read back.

    All values round-trip, except that empty strings are read back as null.
    """
    string_df = rows.select(
        *(col(quoted(name)).cast("string") for name in rows.columns)
    )
    string_df.write.options(**QUOTED_CSV, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(
        location, mode="overwrite", lineSep="\n", emptyValue=""
    )
    return read_quoted_csv(rows.sparkSession, location, dict(rows.dtypes), lineSep="\n")
