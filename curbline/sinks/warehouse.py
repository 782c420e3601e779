"""A Spark catalog schema and the directory that stores its tables."""

import json
import math
from collections.abc import Mapping, Sequence, Set
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.functions.columns import quoted
from curbline.schemas import to_ddl
from curbline.session import core_count, session_settings
from curbline.sinks.files import partitioned_writer
from curbline.storage import Folder, input_bytes, new_folder, unique_name

# Rows expand to about twenty times their Parquet size during a sort. These input sizes per bucket
# and per read split keep the sorts from spilling to disk.
_BYTES_PER_BUCKET = 8 << 20
_BYTES_PER_SPLIT = 32 << 20
# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing of a table by ``columns`` into ``count`` files.

    Spark joins identically bucketed tables on those columns without shuffling either side.
    """

    columns: Sequence[str]
    count: int

    @classmethod
    def sized_for(cls, source_df: DataFrame, columns: Sequence[str]) -> Self:
        """Derive the bucket count from the input size, with at least one bucket per core."""
        required_buckets = math.ceil(input_bytes(source_df) / _BYTES_PER_BUCKET)
        return cls(
            columns,
            min(
                max(required_buckets, core_count(source_df.sparkSession)), _MAX_BUCKETS
            ),
        )


@dataclass(frozen=True)
class TableVersion:
    """A fully written version of a table, stored in ``folder`` under the warehouse root."""

    folder: str
    columns: str
    partition_by: Sequence[str] = ()
    managed: bool = False
    bucket_by: Sequence[str] = ()
    bucket_count: int = 0


class Warehouse:
    """The catalog schema that a job publishes its tables to, created if it does not exist.

    Table ``name`` is ``<schema>.<name>`` in SQL. Replacing tables never modifies files being read:
    new versions go to new directories, and a manifest listing every table's live directory is
    committed last. Opening a warehouse syncs the catalog with that manifest, so a new process
    finds the tables, and tables published together are never left partially updated.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_sql_string_literal(self.folder.uri)}"
        )
        for name, version in self._live()[1].items():
            if not (
                self.has_table(name) and self.location_of(name).endswith(version.folder)
            ):
                self._register(name, version)

    @classmethod
    def for_run(cls, spark: SparkSession, job_name: str) -> Self:
        """Create an empty warehouse on shared storage, isolated from other runs."""
        location = new_folder(spark, job_name)
        return cls(spark, location.rsplit("/", 1)[1], location)

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{quoted(self.schema)}.{quoted(name)}"

    def has_table(self, name: str) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def location_of(self, name: str) -> str:
        """Return the table location registered in the catalog."""
        return self._details(name)["location"]

    def _details(self, name: str) -> dict:
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        ).first()
        return json.loads(metadata_json)

    def table(self, name: str) -> DataFrame:
        """Refresh and read a table, including files added since the last read."""
        self.refresh(name)
        return self.spark.table(self.qualified(name))

    def refresh(self, name: str) -> None:
        """Invalidate a table's cached metadata so the session's next query sees new files."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Create or replace a table and return it. A failure leaves the previous version intact."""
        self.publish({name: self.stage(name, df, partition_by, cluster_by, buckets)})
        return self.spark.table(self.qualified(name))

    def replace_managed_table(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``replace_table``, but the table is managed, so dropping it deletes its files."""
        self.publish({name: replace(self.stage(name, df), managed=True)})
        return self.spark.table(self.qualified(name))

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> TableVersion:
        """Write a new table version, which is not visible to readers until it is published."""
        if buckets and partition_by:
            raise ValueError("A table has either partitions or buckets.")
        folder = f"versions/{unique_name(name)}"
        version = TableVersion(folder, to_ddl(dict(df.dtypes)), partition_by)
        if buckets:
            self._write_buckets(df, folder, buckets)
            return replace(
                version, bucket_by=buckets.columns, bucket_count=buckets.count
            )
        if partition_by:
            with partitioned_writer(df, partition_by, cluster_by) as writer:
                writer.save(self.folder / folder)
        else:
            df.write.parquet(self.folder / folder)
        return version

    def _write_buckets(self, df: DataFrame, folder: str, buckets: BucketSpec) -> None:
        """Write one bucket per task. Data last grouped by the bucket columns is not reshuffled."""
        bucketing_conf = {
            "spark.sql.shuffle.partitions": str(buckets.count),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_SPLIT),
        }
        repartitioned_df = df.repartition(buckets.count, *map(quoted, buckets.columns))
        writer = repartitioned_df.write.format("parquet").bucketBy(
            buckets.count, *buckets.columns
        )
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        staging_table = unique_name("draft")
        with session_settings(df.sparkSession, bucketing_conf):
            writer.saveAsTable(self.qualified(staging_table), path=self.folder / folder)
        self._drop(staging_table)

    def publish(self, versions: Mapping[str, TableVersion]) -> None:
        """Commit staged versions atomically, then register them in the catalog."""
        self._record(versions)
        for name, version in versions.items():
            self._register(name, version)

    def unused_folders(self) -> list[str]:
        """List superseded and unpublished versions that a retention job may delete between runs."""
        live_folders = {version.folder for version in self._live()[1].values()}
        return [
            self.folder / name
            for name in self.folder.find("versions/*")
            if name not in live_folders
        ]

    def _record(self, versions: Mapping[str, TableVersion]) -> None:
        manifest_no, live_versions = self._live()
        manifest = {
            name: asdict(version)
            for name, version in {**live_versions, **versions}.items()
        }
        try:
            self.folder.create_file(
                f"live/{manifest_no + 1:012}.json", json.dumps(manifest).encode()
            )
        except FileExistsError:
            if self._live()[0] == manifest_no:
                raise
            # A concurrent job committed first. Retry on top of its manifest to keep its tables.
            self._record(versions)

    def _live(self) -> tuple[int, dict[str, TableVersion]]:
        """Return the latest manifest's sequence number and the live version of each table."""
        if not (manifest_paths := self.folder.find("live/*.json")):
            return 0, {}
        manifest = json.loads(self.folder.read_text(manifest_paths[-1]))
        manifest_no = int(
            manifest_paths[-1].removeprefix("live/").removesuffix(".json")
        )
        return manifest_no, {
            name: TableVersion(**version) for name, version in manifest.items()
        }

    def _register(self, name: str, version: TableVersion) -> None:
        table = self.qualified(name)
        location = self.folder / version.folder
        if self._differs_only_in_location(name, version):
            self.repoint_table(name, location)
            return
        self._drop(name)
        create_sql = f"CREATE TABLE {table} ({version.columns}) USING parquet"
        if version.partition_by:
            create_sql += (
                f" PARTITIONED BY ({', '.join(map(quoted, version.partition_by))})"
            )
        if version.bucket_by:
            create_sql += f" CLUSTERED BY ({', '.join(map(quoted, version.bucket_by))})"
            create_sql += f" INTO {version.bucket_count} BUCKETS"
        if version.managed:
            self.spark.sql(create_sql)
            self.repoint_table(name, location)
        else:
            self.spark.sql(f"{create_sql} LOCATION {_sql_string_literal(location)}")
        if version.partition_by:
            with session_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.catalog.recoverPartitions(table)

    def _differs_only_in_location(self, name: str, version: TableVersion) -> bool:
        if version.partition_by or not self.has_table(name):
            return False
        metadata = self._details(name)
        if (
            metadata.get("partition_columns")
            or (metadata["type"] == "MANAGED") != version.managed
        ):
            return False
        buckets = metadata.get("bucket_columns", []), metadata.get("num_buckets", 0)
        if buckets != (list(version.bucket_by), version.bucket_count):
            return False
        columns = self.spark.catalog.listColumns(self.qualified(name))
        return (
            to_ddl({column.name: column.dataType for column in columns})
            == version.columns
        )

    def replace_external_table(
        self, name: str, location: str, schema: StructType | None = None, **options: str
    ) -> DataFrame:
        """Create or replace a table over a Parquet directory or glob without copying data."""
        self._drop(name)
        table = self.qualified(name)
        return self.spark.catalog.createTable(
            table, location, "parquet", schema, **options
        )

    def repoint_table(self, name: str, location: str) -> None:
        """Atomically point an external table at a new location with the same schema."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION {_sql_string_literal(location)}"
        )

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view."""
        command = "ALTER" if self.has_table(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def switch_folder_view(
        self,
        name: str,
        columns_ddl: str,
        folders: Set[str],
        previous_folders: Set[str] | None,
    ) -> None:
        """Atomically point a view at the Parquet files in the given subfolders of ``name``.

        Each folder is a partition of a backing table, so only changes from ``previous_folders``
        are applied and no file listing is needed. If it is None, the backing table is recreated.
        """
        backing_table = self.qualified(f"{name}__folders")
        if previous_folders is None:
            self._drop(f"{name}__folders")
            self.spark.sql(
                f"CREATE TABLE {backing_table} ({columns_ddl}, stored_in STRING) USING parquet "
                f"PARTITIONED BY (stored_in) LOCATION {_sql_string_literal(self.folder / name)}"
            )
            previous_folders = set()

        def format_partition_spec(folder: str) -> str:
            return f"PARTITION (stored_in = {_sql_string_literal(folder)})"

        if added_folders := folders - previous_folders:
            add_specs = (
                f"{format_partition_spec(folder)} LOCATION {_sql_string_literal(self.folder / f'{name}/{folder}')}"
                for folder in added_folders
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(add_specs)}"
            )
        live_folders_sql = (
            ", ".join(map(_sql_string_literal, sorted(folders))) or "NULL"
        )
        query = f"SELECT * EXCEPT (stored_in) FROM {backing_table} WHERE stored_in IN ({live_folders_sql})"
        self.replace_view(name, query)
        if drop_specs := ", ".join(
            map(format_partition_spec, previous_folders - folders)
        ):
            self.spark.sql(f"ALTER TABLE {backing_table} DROP IF EXISTS {drop_specs}")

    def checkpoint_location(self, name: str) -> str:
        """Return a table's streaming checkpoint path. Keep the checkpoint and table together."""
        return self.folder / f"checkpoints/{name}"

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
