"""Small-file compaction for partitioned datasets with frequent appends."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, equal_null, pmod, xxhash64

from curbline.operators.joins import broadcast_if_small
from curbline.session import many_partitions_settings
from curbline.storage import Folder, materialize, unique_name

ROWS_PER_FILE = 1_000_000

# Spark's readers skip names that begin with an underscore.
_STAGING_FOLDER = "_compaction"


@dataclass(frozen=True)
class PartitionedDataset:
    """A Parquet dataset partitioned by ``partition_by``. Concurrent writers are not supported."""

    spark: SparkSession
    location: str
    columns: str
    partition_by: str

    def read(self) -> DataFrame:
        """Read the full dataset."""
        with many_partitions_settings(self.spark):
            return self.spark.read.schema(self.columns).parquet(self.location)

    def folder_sizes(self) -> DataFrame:
        """Return ``rows``, ``files`` and ``largest_file`` per partition value (``folder``)."""
        partition_col = col(self.partition_by).alias("folder")
        file_row_counts_df = (
            self.read().groupBy(partition_col, "_metadata.file_path").count()
        )
        return materialize(
            file_row_counts_df.groupBy("folder").agg(
                F.sum("count").alias("rows"),
                count("*").alias("files"),
                F.max("count").alias("largest_file"),
            )
        )

    def compact(
        self, cluster_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE
    ) -> int:
        """Compact partitions into sorted files and return the number of partitions rewritten.

        A partition is skipped if no file exceeds ``rows_per_file`` and, allowing for one extra
        file, its files average at least half that size. The rest are written to staging, where row
        counts are validated before any existing file is removed. If a run fails while overwriting
        partitions, the next run restores them from staging.
        """
        root = Folder(self.spark, self.location)
        for marker in root.find(f"{_STAGING_FOLDER}/*/checked"):
            self._restore(
                Folder(self.spark, root / marker.rpartition("/")[0]), cluster_by
            )
        sizes_df = self.folder_sizes()
        is_fragmented = col("files") > 1 + 2 * col("rows") / rows_per_file
        to_compact_df = sizes_df.filter(
            is_fragmented | (col("largest_file") > rows_per_file)
        )
        if not (partition_count := to_compact_df.count()):
            return 0
        run_folder = Folder(
            self.spark, root / f"{_STAGING_FOLDER}/{unique_name('run')}"
        )
        staging = replace(self, location=run_folder / "rows")
        self._copy(to_compact_df, staging, cluster_by, rows_per_file)
        if (
            mismatch := to_compact_df.select("folder", "rows")
            .subtract(staging._row_counts())
            .first()
        ):
            raise RuntimeError(
                f"The draft of folder {mismatch.folder} lacks its {mismatch.rows} rows."
            )
        run_folder.create_file("checked", str(rows_per_file).encode())
        staging._copy(to_compact_df, self, cluster_by, rows_per_file)
        run_folder.create_file("done", b"")
        run_folder.discard()
        return partition_count

    def _row_counts(self) -> DataFrame:
        return self.folder_sizes().select("folder", "rows")

    def _restore(self, run_folder: Folder, cluster_by: Sequence[str]) -> None:
        """Restore partitions with missing rows from an interrupted run's staging data."""
        if run_folder.find("done"):
            return
        staging = replace(self, location=run_folder / "rows")
        current_counts_df = self._row_counts().toDF("own_folder", "own_rows")
        is_complete = equal_null("folder", "own_folder") & (
            col("own_rows") >= col("rows")
        )
        incomplete_df = staging._row_counts().join(
            current_counts_df, is_complete, "left_anti"
        )
        staging._copy(
            incomplete_df, self, cluster_by, int(run_folder.read_text("checked"))
        )
        run_folder.create_file("done", b"")

    def _copy(
        self,
        partitions_df: DataFrame,
        target: Self,
        cluster_by: Sequence[str],
        rows_per_file: int,
    ) -> None:
        """Overwrite the given partitions in ``target``, salting large ones for a task per file."""
        values = [row.folder for row in partitions_df.collect()]
        partition_col = col(self.partition_by)
        df = self.read().filter(
            coalesce(partition_col.isin(values), partition_col.isNull())
        )
        file_counts_df = partitions_df.select(
            "folder", ceil(col("rows") / rows_per_file)
        )
        file_counts_df = broadcast_if_small(file_counts_df.toDF("_folder", "_shares"))
        joined_df = df.join(file_counts_df, equal_null(self.partition_by, "_folder"))
        sorted_df = (
            joined_df.repartition(
                self.partition_by, pmod(xxhash64(*df.columns), "_shares")
            )
            .select(*df.columns)
            .sortWithinPartitions(self.partition_by, *cluster_by)
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": rows_per_file,
        }
        writer = sorted_df.write.options(**options).partitionBy(self.partition_by)
        with many_partitions_settings(self.spark):
            writer.parquet(target.location, mode="overwrite")
