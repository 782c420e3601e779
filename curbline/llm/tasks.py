"""Helpers for running vectorised Python on size-bounded batches inside Spark tasks."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

import curbline
from curbline.llm.arrays import lengths_to_offsets
from curbline.llm.columns import unused_column_name, null_to_empty, with_fields
from curbline.session import core_count
from curbline.storage import Folder, materialize, new_temp_folder, unique_name

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 32


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, even if it is not installed there."""
    root = Path(curbline.__file__).parent
    archive = io.BytesIO()
    if not root.is_dir():
        return
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in root.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_temp_folder(spark, "code"))
    name = f"{unique_name(root.name)}.zip"
    folder.create_file(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder / name)


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function annotated to take and return Arrow arrays."""
    ship_library(spark)
    return arrow_udf(func, return_type)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, end)
        start = end


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column, treating nulls as empty strings."""

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[row_slice].cast(pa.string())
            for row_slice in _slice_by_bytes(texts, SLICE_BYTES)
        )
        return pa.concat_arrays([func(chunk) for chunk in chunks])

    return make_arrow_udf(spark, process_texts, return_type)(null_to_empty("text"))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over size-bounded Arrow batches of a DataFrame with a ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, slice_text_batches(batches, slice_bytes))

    ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, replacing null texts with empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        col_idx = batch.schema.get_field_index("text")
        for row_slice in _slice_by_bytes(texts, max_bytes):
            yield batch[row_slice].set_column(
                col_idx, "text", texts[row_slice].cast(pa.string())
            )


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed for the target size, with at least one per core."""
    return max(core_count(spark), math.ceil(total_size / shard_size))


def map_shards(
    df: DataFrame,
    key: Column,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition rows into shards by ``key`` and apply ``func`` to each whole shard.

    This batches many small groups into one call. The caller must bound the row count per key.
    """

    def process_shard(table: pa.Table) -> pa.Table:
        return func(table)

    ship_library(df.sparkSession)
    sharded_df = df.withColumn("shard", pmod(xxhash64(key), lit(num_shards)))
    return sharded_df.groupBy("shard").applyInArrow(process_shard, schema)


def _iter_broadcast_blocks(lookup_df: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more blocks of string rows. Only a single-row block may exceed ``max_bytes``."""
    block, block_bytes = [], 0
    for row in lookup_df.toLocalIterator():
        row_bytes = _ROW_OVERHEAD_BYTES + sum(
            len(value.encode()) for value in row if value
        )
        if block and block_bytes + row_bytes > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(row)
        block_bytes += row_bytes
    yield block


def search_in_blocks(
    df: DataFrame,
    lookup_df: DataFrame,
    max_bytes: int,
    search: Callable[[list[Row]], Column],
    combine: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column],
) -> DataFrame:
    """Match every row against a lookup table of any size, one broadcastable block at a time.

    ``search`` returns a row's matches in one block, ``combine`` merges two results, and the struct
    fields from ``finish`` become columns. A single block needs no shuffle or materialization. Rows
    are materialized between blocks so that no task holds two blocks in memory.
    """
    matches_col = unused_column_name(df)
    blocks = _iter_broadcast_blocks(lookup_df, max_bytes)
    df = df.withColumn(matches_col, search(next(blocks)))
    block_matches_col = unused_column_name(df)
    for block in blocks:
        df = materialize(df).withColumn(block_matches_col, search(block))
        df = df.withColumn(
            matches_col, combine(col(matches_col), col(block_matches_col))
        ).drop(block_matches_col)
    return with_fields(df, finish(col(matches_col))).drop(matches_col)
