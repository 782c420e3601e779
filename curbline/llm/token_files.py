"""Store token ids in Arrow files as fixed-length sequences that a trainer can memory-map.

A dataset is a directory of Arrow IPC files (record batches followed by a footer of their offsets)
and a Parquet ``manifest`` that lists the files in order. Documents are packed contiguously, and
only the last sequence of each file is padded. Each row is one sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``end_mask``: a fixed-size list of booleans, true for the last token of each document;
- ``doc_ids``: the ids of the documents that end in this sequence.

Files are uncompressed and every batch except a file's last has the same row count, which allows
constant-time, zero-copy access to any sequence. Each task attempt writes a uniquely named file, and
the manifest records only committed attempts, so an executor failure cannot corrupt a dataset.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from curbline.llm.arrays import lengths_to_offsets, to_list_array
from curbline.llm.encoding import Encoder
from curbline.llm.tasks import ship_library, slice_text_batches
from curbline.storage import Folder

SEQUENCE_LENGTH = 2048
_SEQUENCES_PER_BATCH = 256
# Each slice scans the encoder's cache once, so a few large slices are cheaper than many small ones.
_SLICE_BYTES = 6 << 20
_MANIFEST_SCHEMA = (
    "part bigint, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("/"):
        uri = f"file:{uri}"
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
    )


class TokenFile:
    """Random-access reader for the sequences in a token file. Local files are memory-mapped."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        open_file = pa.memory_map if fs.type_name == "local" else fs.open_input_file
        self._source = open_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = self._reader.get_batch(0).num_rows

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * self._batch_rows
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the columns of one sequence as zero-copy views."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as ``(doc_ids, token_ids, offsets)``."""
        pending_chunks = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            n_pending_tokens = sum(map(len, pending_chunks))
            end_offsets = (
                np.flatnonzero(batch["end_mask"].flatten()) + n_pending_tokens + 1
            )
            pending_chunks.append(batch["input_ids"].flatten().to_numpy())
            if end_offsets.size:
                token_ids = np.concatenate(pending_chunks)
                pending_chunks = [token_ids[end_offsets[-1] :]]
                yield batch["doc_ids"].flatten(), token_ids[
                    : end_offsets[-1]
                ], np.concatenate([[0], end_offsets])


class _SequencePacker:
    """Packs a stream of tokenized documents into batches of fixed-length sequences."""

    def __init__(self, dtype: np.dtype, length: int):
        self._length = length
        self._ids = np.empty(0, dtype)
        self._ends = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self.schema = self._take(0).schema
        self.documents = self.tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        end_mask = np.zeros(len(token_ids), bool)
        end_mask[offsets[1:] - 1] = True
        self._ids, self._ends = np.concatenate([self._ids, token_ids]), np.concatenate(
            [self._ends, end_mask]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.documents += len(doc_ids)
        self.tokens += len(token_ids)

    def batches(self, final: bool = False) -> Iterator[pa.RecordBatch]:
        """Yield all full batches from the buffer, and flush the remainder if ``final`` is true."""
        tokens_per_batch = _SEQUENCES_PER_BATCH * self._length
        while len(self._ids) >= (1 if final else tokens_per_batch):
            yield self._take(min(tokens_per_batch, len(self._ids)))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        flat_columns = {
            "input_ids": self._ids[:n_tokens],
            "attention_mask": np.ones(n_tokens, bool),
            "end_mask": self._ends[:n_tokens],
        }
        flat_columns = {
            name: np.pad(values, (0, -n_tokens % self._length))
            for name, values in flat_columns.items()
        }
        doc_id_offsets = lengths_to_offsets(
            flat_columns["end_mask"].reshape(-1, self._length).sum(axis=1)
        )
        columns = {
            name: pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for name, values in flat_columns.items()
        }
        columns["doc_ids"] = to_list_array(
            doc_id_offsets, self._doc_ids[: doc_id_offsets[-1]]
        )
        self._ids, self._ends = self._ids[n_tokens:], self._ends[n_tokens:]
        self._doc_ids = self._doc_ids[doc_id_offsets[-1] :]
        return pa.record_batch(columns)


def _write_part(
    rows: Iterator[pa.RecordBatch], folder: str, encoder: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one token file and yield its manifest entry."""
    slices = slice_text_batches(rows, _SLICE_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    packer = _SequencePacker(encoder.value.dtype, length)
    filename = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
    fs, path = _resolve_filesystem(f"{folder}/{filename}")
    with fs.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, packer.schema
    ) as writer:
        for docs in chain([first_slice], slices):
            packer.add(docs["doc_id"], *encoder.value.encode(docs["text"]))
            writer.write_table(pa.Table.from_batches(packer.batches(), packer.schema))
        writer.write_table(
            pa.Table.from_batches(packer.batches(final=True), packer.schema)
        )
    manifest_entry = {
        "part": partition_id,
        "file": filename,
        "n_documents": packer.documents,
        "n_tokens": packer.tokens,
        "n_sequences": -(-packer.tokens // length),
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and write in ascending ``doc_id`` order.

    No other special tokens are added. ``location`` must not already contain a dataset and must be
    accessible to both Spark and Arrow. Writes one file per shuffle partition and returns the manifest.

    Null or empty text encodes to just the EOS token. Long documents span as many sequences as
    needed. Null ``doc_id`` values sort last. Rows with a duplicate ``doc_id`` are all written, ordered
    by text hash. Other columns are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = Folder(spark, location)
    folder.make()
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"), eos_token_id)
    )
    # The last two keys reduce skew: range partitioning can split a heavily duplicated doc_id or row.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    (
        docs.select(col("doc_id").cast("bigint"), "text")
        .withColumns(tiebreakers)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*tiebreakers)
        .mapInArrow(
            partial(
                _write_part, folder=folder.uri, encoder=encoder, length=sequence_length
            ),
            _MANIFEST_SCHEMA,
        )
        .write.parquet(folder / "manifest")
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file, with its ``uri`` and ``start``, the token count of all preceding files."""
    folder = Folder(spark, location)
    preceding_files_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(folder / "manifest")
    return manifest.withColumns(
        {
            "uri": concat(lit(folder / ""), "file"),
            "start": zeroifnull(F.sum("n_tokens").over(preceding_files_window)),
        }
    )


def _read_parts(manifest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        start_offset = manifest_entry["start"]
        with TokenFile(manifest_entry["uri"]) as token_file:
            for doc_ids, token_ids, offsets in token_file.documents():
                buffers = map(
                    pa.py_buffer,
                    [(4 * offsets).astype(np.int32), token_ids.astype("<u4")],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(doc_ids), [None, *buffers]
                        ),
                    }
                )
                start_offset += len(token_ids)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token count of all preceding documents, excluding padding. ``ids`` is a binary
    column of little-endian uint32 token ids, including the EOS token.
    """
    ship_library(spark)
    manifest = read_manifest(spark, location).select("uri", "start")
    output_schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        _read_parts, output_schema
    )
