"""Keyed loads of JSON records: upserts and SCD Type 2 history.

A load is a DataFrame of records with a ``record_no``; a higher number means a later record. Loads
are numbered in the order they are applied. For overwrite and append loads, see ``AppendTable``.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from curbline.operators.partitions import repartition_for_parsing
from curbline.operators.ranking import deduplicate_by_key
from curbline.schemas import Schema
from curbline.session import run_concurrently
from curbline.sinks.appends import AppendTable
from curbline.sinks.evolution import fit_stored_types
from curbline.sinks.snapshots import SnapshotTable
from curbline.sinks.warehouse import Warehouse
from curbline.sources.json_records import infer_schema_per_load, expand_payload
from curbline.storage import cached

KEY_BUCKETS = 16

_CURRENT, _CLOSED = "current", "closed"


def iter_loads(
    records: DataFrame, declared_schema: Schema, discover: bool = False
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``load_no`` in ascending order, with its JSON records parsed into columns.

    With ``discover``, columns are also inferred from each load's undeclared keys. Empty input
    yields one empty load, so that the target table is still created.
    """
    if discover:
        inferred_schemas = infer_schema_per_load(repartition_for_parsing(records))
    else:
        inferred_schemas = {
            number: {} for (number,) in records.select("load_no").distinct().collect()
        }
    for load_no in sorted(inferred_schemas) or [1]:
        batch = repartition_for_parsing(records.filter(col("load_no") == load_no)).drop(
            "load_no"
        )
        yield load_no, expand_payload(
            batch, declared_schema, inferred_schemas.get(load_no)
        )


def _latest_first() -> list[Column]:
    return [desc("load_no"), desc("record_no")]


class KeyedTable:
    """A table holding the latest full record per key, with its ``load_no`` and ``record_no``.

    New columns in a load are added to the schema. Records with a null key are quarantined in
    ``<name>_set_aside``.

    Rows are hash-partitioned by key into ``buckets``, and a load rewrites only the affected
    buckets. Use more buckets for a large table; the first load after the bucket count changes
    rewrites the whole table.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: str, buckets: int = KEY_BUCKETS
    ):
        self._key = key
        self._of_buckets = f"_of_{buckets}"
        bucket = concat(pmod(xxhash64(key), lit(buckets)), lit(self._of_buckets))
        self.table = SnapshotTable(warehouse, name, slice_by=bucket)
        self.set_aside = AppendTable(warehouse, f"{name}_set_aside")

    def replace(self, batch: DataFrame, load_no: int) -> None:
        """Overwrite the table with the latest record per key from a load."""
        with cached(self._completed(batch, load_no)) as df:
            self.set_aside.replace(df.filter(isnull(self._key)), load_no)
            valid_df = df.filter(isnotnull(self._key))
            self.table.replace(
                deduplicate_by_key(valid_df, [self._key], _latest_first())
            )

    def merge(self, batch: DataFrame, load_no: int) -> None:
        """Upsert a load. If it has a ``load_no`` column, records are ranked by that column."""
        batch = fit_stored_types(batch, self.table.columns)
        with cached(self._completed(batch, load_no)) as df:
            valid_df = df.filter(isnotnull(self._key))
            null_key_df = df.filter(isnull(self._key))
            affected_buckets, _ = run_concurrently(
                df.sparkSession,
                partial(self.table.slices_of, valid_df),
                partial(self.set_aside.append, null_key_df, load_no),
            )
            if not all(name.endswith(self._of_buckets) for name in self.table.slices):
                affected_buckets = None
            combined_df = self.table.with_stored(valid_df, affected_buckets)
            self.table.replace(
                deduplicate_by_key(combined_df, [self._key], _latest_first()),
                affected_buckets,
            )

    def _completed(self, batch: DataFrame, load_no: int) -> DataFrame:
        defaults = {self._key: lit(None).cast("bigint"), "load_no": lit(load_no)}
        missing_columns = {
            name: value for name, value in defaults.items() if name not in batch.columns
        }
        return batch.withColumns(missing_columns)


class HistoryTable:
    """An SCD Type 2 table holding every version of each key, with its validity range in loads.

    Closed versions are stored in a separate append-only partition, so the cost of a load scales
    with the number of current rows, regardless of the size of the history.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        version_status = when(col("is_current"), _CURRENT).otherwise(_CLOSED)
        self.table = SnapshotTable(warehouse, name, slice_by=version_status)
        self._key = key

    def apply(self, batch: DataFrame, load_no: int) -> None:
        """Insert a version for each new or changed key. Loads already applied are skipped."""
        if self.table.has_load(load_no):
            return
        batch = fit_stored_types(batch, self.table.columns)
        latest = deduplicate_by_key(
            batch.filter(isnotnull(self._key)), [self._key], [desc("record_no")]
        )
        incoming = latest.drop("record_no").withColumn("from_load", lit(load_no))
        candidates = self.table.with_stored(incoming, {_CURRENT}).drop(
            "to_load", "is_current"
        )
        tracked_values = struct(
            *(name for name in candidates.columns if name != "from_load")
        )
        version_window = Window.partitionBy(self._key).orderBy("from_load")
        versions = (
            candidates.withColumn(
                "_changed",
                ~tracked_values.eqNullSafe(lag(tracked_values).over(version_window)),
            )
            .filter("_changed")
            .drop("_changed")
            .withColumn("to_load", lead("from_load").over(version_window))
            .withColumn("is_current", isnull("to_load"))
        )
        self.table.replace(versions, {_CURRENT}, load_no)


def summarize_merge_changes(
    records: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Count the merge actions per ``load_no``, along with the table's row count after each load.

    Records are reduced to one per key and load before the shuffle, so the window that compares
    consecutive versions of a key processes at most one row per load.
    """
    previous_content = lag("content").over(Window.partitionBy(key).orderBy("load_no"))
    latest_records = (
        records.groupBy(key, "load_no")
        .agg(
            max_by(struct(*value_columns), "record_no").alias("content"),
            count("*").alias("rows"),
        )
        .withColumn("previous", previous_content)
    )
    has_key = isnotnull(key)
    row_count = col("rows")
    is_new = isnull("previous")
    is_unchanged = equal_null("previous", "content")
    action_counts = latest_records.groupBy("load_no").agg(
        count_if(has_key & is_new).alias("inserted"),
        count_if(has_key & ~is_new & ~is_unchanged).alias("updated"),
        count_if(has_key & is_unchanged).alias("unchanged"),
        F.sum(when(has_key, row_count - 1).otherwise(0)).alias("superseded"),
        F.sum(when(has_key, 0).otherwise(row_count)).alias("rejected"),
    )
    return action_counts.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("load_no"))
    )
