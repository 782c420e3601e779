"""Copy-on-write Parquet tables with atomic snapshot commits.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses
data. Each change is therefore written to a new folder, then committed by creating a small pointer
file that lists the active folders. Until the commit, readers and reruns see the previous snapshot.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from curbline.operators.ranking import SortOrder, deduplicate_by_key
from curbline.schemas import Schema, to_ddl
from curbline.session import many_partitions_settings
from curbline.sinks.files import partitioned_writer
from curbline.sinks.warehouse import Warehouse
from curbline.storage import Folder, unique_name

Partitions = set[str] | None
"""A set of partition values, or None for the whole table."""


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/slice=")[2]


@dataclass(frozen=True)
class _SnapshotPointer:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    columns: Schema | None = None
    load_no: int | None = None


class SnapshotTable:
    """A single-writer table with atomic commits.

    ``slice_by`` is an expression, such as the pickup date, that defines the partitions (slices).
    A change then reads and rewrites only the affected partitions. Partition values become folder
    names, so they must have low cardinality and contain only letters, digits, dashes and
    underscores.

    The table is queryable as ``<schema>.<name>`` after every commit. A DataFrame read from it
    stays valid through the next commit; after that, unreferenced folders written by this instance
    are removed. Folders from previous runs are retained; see ``unused_folders``.
    """

    def __init__(self, warehouse: Warehouse, name: str, slice_by: Column | None = None):
        self._warehouse = warehouse
        self._name = name
        self._slice_by = slice_by
        self._folder = Folder(warehouse.spark, warehouse.folder / name)
        self._written: set[str] = set()
        self._pointer = _SnapshotPointer()
        if pointer_files := self._folder.find("pointers/*.json"):
            self._pointer = _SnapshotPointer(
                **json.loads(self._folder.read_text(pointer_files[-1]))
            )
            self._publish(earlier=_SnapshotPointer())

    @property
    def exists(self) -> bool:
        """Whether a snapshot has been committed, even an empty one."""
        return self._pointer.columns is not None

    @property
    def columns(self) -> Schema:
        """The table schema; empty before the first commit."""
        return self._pointer.columns or {}

    @property
    def slices(self) -> set[str]:
        """The values of the non-empty partitions."""
        return set(map(_parse_partition_value, self._pointer.folders))

    def has_load(self, load_no: int | None) -> bool:
        """Return whether load ``load_no``, or a later one, has been applied."""
        last_load_no = self._pointer.load_no
        return (
            load_no is not None and last_load_no is not None and load_no <= last_load_no
        )

    def slices_of(self, df: DataFrame) -> Partitions:
        """Return the partition values in ``df``, or None if partition pruning would not help."""
        if self._slice_by is None or not self._pointer.folders:
            return None
        return {row[0] for row in df.select(self._slice_name()).distinct().collect()}

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(
                f"Nothing has been stored in {self._folder.uri} yet."
            )
        spark = self._warehouse.spark
        paths = [self._folder / name for name in self._folders_of(partitions)]
        with many_partitions_settings(spark):
            return spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def with_stored(self, df: DataFrame, partitions: Partitions = None) -> DataFrame:
        """Union ``df`` with the existing rows by column name, allowing missing columns."""
        if not self.exists:
            return df
        return self.read(partitions).unionByName(df, allowMissingColumns=True)

    def replace(
        self, df: DataFrame, partitions: Partitions = None, load_no: int | None = None
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``.

        A listed partition with no new rows becomes empty. Rows for other partitions are appended.
        """
        previous = self._pointer
        version = self._pointer.version + 1
        retained = sorted(set(previous.folders) - set(self._folders_of(partitions)))
        if retained and dict(df.dtypes) != previous.columns:
            # All files share one schema, so schema evolution requires a full rewrite.
            df = self.with_stored(df, {*map(_parse_partition_value, retained)})
            retained = []
        added = self._write(df, unique_name(f"v{version}"))
        last_load_no = previous.load_no if load_no is None else load_no
        self._switch_to(
            _SnapshotPointer(version, retained + added, dict(df.dtypes), last_load_no)
        )

    def update(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_no: int | None = None,
    ) -> Partitions:
        """Rewrite the affected partitions by applying ``combine`` to their new and existing rows.

        Return the affected partitions. An already applied ``load_no`` is skipped, which makes
        numbered loads idempotent.
        """
        partitions = set() if self.has_load(load_no) else self.slices_of(df)
        if partitions != set():
            self.replace(combine(self.with_stored(df, partitions)), partitions, load_no)
        return partitions

    def merge(
        self, df: DataFrame, key_columns: Sequence[str], order_by: SortOrder
    ) -> Partitions:
        """Upsert ``df``, keeping the entire first row per key, new or existing, by ``order_by``.

        The result does not depend on arrival order, so loads can be replayed or merged out of
        order. All rows with the same key must belong to the same partition.
        """
        return self.update(
            df, lambda union_df: deduplicate_by_key(union_df, key_columns, order_by)
        )

    def unused_folders(self) -> list[str]:
        """List folders the current snapshot does not reference, which a retention job may remove."""
        all_folders = self._folder.find(
            "v*" if self._slice_by is None else "v*/slice=*"
        )
        return [
            self._folder / name
            for name in sorted({*all_folders} - {*self._pointer.folders})
        ]

    def _slice_name(self) -> Column:
        return coalesce(self._slice_by.cast("string"), lit("none"))

    def _folders_of(self, partitions: Partitions) -> list[str]:
        folders = self._pointer.folders
        return [
            name
            for name in folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def _write(self, df: DataFrame, name: str) -> list[str]:
        if self._slice_by is None:
            df.write.parquet(self._folder / name)
            return [name]
        with partitioned_writer(
            df.withColumn("slice", self._slice_name()), ["slice"]
        ) as writer:
            writer.save(self._folder / name)
        return self._folder.find(f"{name}/slice=*")

    def _switch_to(self, pointer: _SnapshotPointer) -> None:
        """Commit a snapshot, then remove expired files written by this instance."""
        previous = self._pointer
        pointer_file = f"pointers/{pointer.version:012}.json"
        self._folder.create_file(pointer_file, json.dumps(asdict(pointer)).encode())
        self._pointer = pointer
        self._publish(previous)

        expired = self._written - {*pointer.folders, *previous.folders}
        added = {*pointer.folders} - {*previous.folders}
        self._written = (self._written - expired) | added | {pointer_file}
        parents_in_use = {path.partition("/")[0] for path in self._written}
        for path in expired:
            parent = path.partition("/")[0]
            self._folder.discard(path if parent in parents_in_use else parent)

    def _publish(self, earlier: _SnapshotPointer) -> None:
        """Point the catalog at the active folders.

        A catalog table has a single location, so partitioned snapshots are exposed as a view.
        """
        schema_ddl = to_ddl(self.columns)
        folders = self._pointer.folders
        schema_unchanged = self._pointer.columns == earlier.columns
        if self._slice_by is not None:
            known_folders = set(earlier.folders) if schema_unchanged else None
            self._warehouse.switch_folder_view(
                self._name, schema_ddl, set(folders), known_folders
            )
        elif schema_unchanged:
            self._warehouse.repoint_table(self._name, self._folder / folders[0])
        else:
            schema = StructType.fromDDL(schema_ddl)
            self._warehouse.replace_external_table(
                self._name, self._folder / folders[0], schema
            )
