"""Vectorized text operations on flat Arrow and NumPy arrays.

A ragged array is stored as flat values plus ``offsets``: item ``i`` spans
``offsets[i]:offsets[i + 1]``.
"""

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and their offsets. Texts must be non-null."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def translate(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Replace ASCII characters using a ``bytes.maketrans`` translation table."""
    data, offsets = to_bytes(texts)
    return from_bytes(data.tobytes().translate(table), offsets)


@dataclass(frozen=True)
class Parts:
    """The words or lines of a batch of texts, as flat ``values`` with offsets in ``bounds``."""

    values: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def non_empty(cls, split: pa.ListArray) -> "Parts":
        """Build from the output of an Arrow split function, dropping empty strings."""
        values = split.flatten()
        is_non_empty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_non_empty),
            lengths_to_offsets(is_non_empty)[split.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the parts and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hash_distinct(self, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return each part's dictionary index and the XXH64 hash of each dictionary entry."""
        codes, dictionary = self.encode()
        byte_strings = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return codes, np.fromiter(
            map(xxh64_intdigest, byte_strings, repeat(seed)), np.uint64
        )

    def join(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join each range of parts into a space-separated string."""
        selected = self.values.take(ranges(starts, lengths))
        return pc.binary_join(to_list_array(lengths_to_offsets(lengths), selected), " ")


def split_words(texts: pa.StringArray) -> Parts:
    """Split texts into words on ASCII whitespace."""
    return Parts.non_empty(pc.ascii_split_whitespace(texts))
