"""Benchmark contamination detection using word-level multi-pattern search.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), over words instead
of characters. A shift table maps the block of words at the end of the search window to how far the
window can advance without missing a match. When the shift is zero, the hashes of that suffix and
the preceding prefix select a bucket of candidate patterns, which are compared directly.

The benchmark index is broadcast, so documents are scanned without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_union, col, size, sort_array, struct

from curbline.llm.arrays import (
    HASH_MULTIPLIER,
    LOWERCASE_TABLE,
    Parts,
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    ranges,
    split_words,
    translate,
)
from curbline.llm.columns import unused_column_name, null_to_empty
from curbline.llm.tasks import apply_text_udf, search_in_blocks

WINDOW_WORDS = 10
# The index takes about six times as much memory as the benchmark text it covers.
INDEX_TEXT_BYTES = 32 << 20

_BLOCK_WORDS = 3
# The search is vectorized across segments of this many words, with one window per segment.
_SEGMENT_WORDS = 128
# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)


def _split_normalized_words(texts: pa.StringArray) -> Parts:
    return split_words(translate(texts, _NORMALIZATION_TABLE))


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of the ``length`` symbols at each start offset."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset]) * HASH_MULTIPLIER
    return hashes >> 32


class WuManber:
    """Wu-Manber matcher for fixed-length patterns, given by their start offsets in ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length, self._symbols = length, symbols
        self._block = min(length, _BLOCK_WORDS)
        self._prefix = length - self._block
        keys = self._bucket(symbols, starts)
        order = np.argsort(keys, kind="stable")
        starts = starts[order]
        is_new = np.append(True, ~self._equal(starts[1:], symbols, starts[:-1]))
        self._keys = keys[order][is_new]
        self._starts = starts[is_new]
        # Maps each input pattern to its id after deduplication.
        self.numbers = np.empty(len(order), np.int64)
        self.numbers[order] = np.cumsum(is_new) - 1

        max_shift = self._prefix + 1
        n_slots = 1 << (8 * len(self._starts) * min(max_shift, 2)).bit_length()
        self._shifts = np.full(
            max(n_slots, 1 << 16), max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._slot(symbols, self._starts + offset)] = (
                self._prefix - offset
            )

    def _slot(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, starts, self._block) & (len(self._shifts) - 1)

    def _bucket(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = _hash_windows(symbols, starts + self._prefix, self._block)
        return suffix_hashes << 32 | _hash_windows(symbols, starts, self._prefix)

    def _equal(
        self, pattern_starts: np.ndarray, text: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        offsets = range(self.length)
        return np.all(
            [self._symbols[pattern_starts + i] == text[starts + i] for i in offsets],
            axis=0,
        )

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets that the shift table cannot rule out."""
        end = len(text) - self.length + 1
        starts = np.arange(0, end, _SEGMENT_WORDS)
        stops = np.minimum(starts + _SEGMENT_WORDS, end)
        candidate_starts = [starts[:0]]
        while starts.size:
            shifts = self._shifts[self._slot(text, starts + self._prefix)]
            candidate_starts.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            starts, stops = starts[starts < stops], stops[starts < stops]
        return np.concatenate(candidate_starts)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match, including overlapping matches."""
        starts = self.candidates(text)
        keys = self._bucket(text, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = ranges(bucket_starts, bucket_sizes)
        is_match = self._equal(self._starts[pattern_ids], text, starts)
        return starts[is_match], pattern_ids[is_match]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two columns of 32-bit integers."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


class _BenchmarkIndex:
    """An index of benchmark n-grams, with a separate matcher for each pattern length.

    With a shared shift table, a single two-word item would limit every shift to one.
    """

    def __init__(self, items: Sequence[Row], window: int):
        words = _split_normalized_words(
            pa.array([item.text for item in items], pa.string())
        )
        codes, self._vocabulary = words.encode()
        encoded_ids = pa.array(
            [item.item_id for item in items], pa.string()
        ).dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        symbols = codes.astype(np.uint32)
        widths = np.minimum(words.counts, window)
        self._searches = []
        for width in np.unique(widths[widths > 0]).tolist():
            window_counts = np.where(widths == width, words.counts - width + 1, 0)
            matcher = WuManber(symbols, ranges(words.bounds[:-1], window_counts), width)
            window_items = np.repeat(item_codes, window_counts)
            postings = _distinct_pairs(
                matcher.numbers[window_items >= 0], window_items[window_items >= 0]
            )
            self._searches.append(
                (matcher, *(column.astype(np.int32) for column in postings))
            )

    def scan(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item ids."""
        words = _split_normalized_words(texts)
        codes = pc.index_in(words.values, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        symbols = codes.to_numpy().astype(np.uint32)
        word_to_text = offsets_to_parent_indices(words.bounds)
        is_hit = np.zeros(len(symbols), bool)
        matches = [np.empty((2, 0), np.int64)]
        for matcher, posting_patterns, posting_items in self._searches:
            starts, pattern_ids = matcher.find(symbols)
            in_one_text = (
                word_to_text[starts] == word_to_text[starts + matcher.length - 1]
            )
            starts = starts[in_one_text]
            pattern_ids = pattern_ids[in_one_text]
            for offset in range(matcher.length):
                is_hit[starts + offset] = True
            text_indices, pattern_ids = _distinct_pairs(
                word_to_text[starts], pattern_ids
            )
            lo, hi = np.searchsorted(
                posting_patterns, np.int32([pattern_ids, pattern_ids + 1])
            )
            matches.append(
                [np.repeat(text_indices, hi - lo), posting_items[ranges(lo, hi - lo)]]
            )
        text_indices, item_codes = _distinct_pairs(*np.hstack(matches))
        hits = np.flatnonzero(is_hit)
        hit_words = to_list_array(
            np.searchsorted(hits, words.bounds), hits - words.bounds[word_to_text[hits]]
        )
        item_offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        )
        columns = [
            words.counts,
            hit_words,
            to_list_array(item_offsets, self._item_ids.take(item_codes)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` by scanning ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Every n-gram of ``window`` words in a benchmark item (``item_id``, ``text``) is a pattern, and a
    shorter item is a single pattern. ``hit_words`` lists the zero-based positions of the words
    covered by any match. ``item_ids`` lists the matched items as sorted strings. A benchmark larger
    than ``index_bytes`` is searched in multiple passes.

    Null and blank texts have no words, in both documents and items. Long texts are not truncated.
    An item with a null id contributes to ``hit_words`` but not ``item_ids``, and item ids are
    deduplicated. Duplicate rows get identical results. An empty benchmark produces no matches, and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    result_schema = (
        "struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<string>>"
    )
    array_fields = ("hit_words", "item_ids")

    def search(items: list[Row]) -> Column:
        index = spark.sparkContext.broadcast(_BenchmarkIndex(items, window))
        return apply_text_udf(
            spark, lambda texts: index.value.scan(texts), result_schema
        )

    def merge_results(acc: Column, result: Column) -> Column:
        merged = (
            array_union(acc[name], result[name]).alias(name) for name in array_fields
        )
        return struct(acc["n_words"].alias("n_words"), *merged)

    def finalize_result(result: Column) -> Column:
        sorted_arrays = (sort_array(result[name]).alias(name) for name in array_fields)
        contaminated = (size(result["hit_words"]) > 0).alias("contaminated")
        return struct(result["n_words"].alias("n_words"), *sorted_arrays, contaminated)

    items = benchmark.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    return search_in_blocks(
        docs, items, index_bytes, search, merge_results, finalize_result
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **search_options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    temp_name = unused_column_name(docs)
    flagged = find_contamination(
        docs.select("text", struct("*").alias(temp_name)), benchmark, **search_options
    )
    return flagged.filter(~col("contaminated")).select(f"{temp_name}.*")
