"""Tests for the FM-index and substring deduplication against brute-force references."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import substring_dedup
from curbline.llm.arrays import lengths_to_offsets
from curbline.llm.columns import words
from curbline.llm.fm_index import FMIndex, WaveletTree
from curbline.llm.substring_dedup import PartitionConfig, remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

passages = st.lists(
    st.tuples(
        st.integers(-2, 3),
        st.lists(st.integers(1, 3), min_size=1, max_size=40).map(bytes),
    ),
    min_size=1,
    max_size=6,
)


def flatten_passages(doc_passages):
    doc_ids, contents = zip(*doc_passages)
    symbols = np.frombuffer(b"".join(contents), np.uint8)
    return (
        symbols,
        lengths_to_offsets([len(content) for content in contents]),
        np.array(doc_ids),
    )


def expected_rows(rows, window):
    def get_ngrams(doc_id, text):
        tokens = split_words(text) if doc_id is not None else []
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(removed), [
            w for n, w in enumerate(split_words(text)) if n not in removed
        ]


def assert_substrings_removed(docs, rows, window, partition_config=PartitionConfig()):
    cleaned = remove_duplicate_substrings(docs, window, partition_config).withColumn(
        "kept", words("kept_text")
    )
    assert_rows_equal(
        cleaned.select("doc_id", "n_removed", "kept"), expected_rows(rows, window)
    )


@pytest.mark.parametrize("skew", [1, 6])
@pytest.mark.parametrize(
    "length, alphabet", [(1, 1), (64, 2), (20, 50), (300, 37), (700, 5)]
)
def test_wavelet_ranks_match_brute_force(length, alphabet, skew):
    sequence = (
        np.random.default_rng(length).random(length) ** (1 / skew) * alphabet
    ).astype(int)
    symbols, positions = np.mgrid[:alphabet, : length + 1].reshape(2, -1)
    expected = [
        (sequence < s).sum() + (sequence[:p] == s).sum()
        for s, p in zip(symbols, positions)
    ]
    assert (
        WaveletTree(sequence, alphabet).sorted_rank(symbols, positions).tolist()
        == expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    _, sequence, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, 100_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / len(sequence))).sum() / len(sequence)
    bits_per_symbol = WaveletTree(sequence, len(counts)).bit_count / len(sequence)
    assert entropy <= bits_per_symbol < entropy + 1 < 0.7 * np.log2(len(counts))


@settings(deadline=None)
@given(passages, passages)
def test_matching_statistics_match_scan_of_earlier_passages(indexed, queried):
    def longest_match_length(doc_id, suffix):
        earlier = [content for other_id, content in indexed if other_id < doc_id]
        return sum(
            any(suffix[: n + 1] in content for content in earlier)
            for n in range(len(suffix))
        )

    symbols, offsets, doc_ids = flatten_passages(queried)
    index = FMIndex(*flatten_passages(indexed), alphabet=4)
    assert index.matching_statistics(
        symbols, offsets[:-1], offsets[1:], doc_ids
    ).tolist() == [
        longest_match_length(doc_id, content[position:])
        for doc_id, content in queried
        for position in range(len(content))
    ]


def test_handles_edge_cases_duplicates_and_threshold_length_passages(spark):
    long_text = generate_text(1, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (-1, long_text),
        (2, long_text.replace(" ", "\n\t")),
        (
            3,
            f"{generate_text(2, 7)} {generate_text(1, 50)} {generate_text(3, 5)} {generate_text(1, 49)}",
        ),
        (4, generate_text(1, 200).title()),
        (None, long_text),
        (None, generate_text(4, 80)),
        (5, f"{generate_text(4, 80)} {generate_text(4, 80)}"),
        (6, generate_text(5, 60)),
        (6, generate_text(5, 70)),
        (7, generate_text(5, 65)),
        (7, generate_text(5, 65)),
        (8, "la " * 700),
        (9, "la " * 55),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "offset", "spans", "n_removed", "home"
    )
    assert_substrings_removed(docs, rows, 50)


def test_finds_all_duplicates_when_skewed_partitions_are_split(spark):
    rng = random.Random(6)
    shared_text = generate_text(1, 30)
    rows = [
        (
            n,
            f"{generate_text(n % 25 + 2, 6)} {shared_text} {generate_text(n % 40 + 2, 9)}",
        )
        for n in range(60)
    ]
    rows += [(100 + n, " ".join(rng.choices("ab", k=40))) for n in range(20)]
    partition_config = PartitionConfig(
        region_windows=8, lane_windows=128, shard_words=150
    )
    assert_substrings_removed(documents(spark, rows), rows, 10, partition_config)


def test_long_periodic_text_needs_at_most_two_search_passes(spark, monkeypatch):
    search_spy = Mock(wraps=substring_dedup._search)
    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    rows = [(1, "la " * 9 + "end"), (2, "la " * 10), (3, "la " * 20_000)]
    assert_substrings_removed(
        documents(spark, rows),
        rows,
        10,
        PartitionConfig(region_windows=16, lane_windows=64),
    )
    assert search_spy.call_count <= 2


def test_kept_text_preserves_whitespace(spark):
    rows = [(1, "a b c d"), (2, " x\n\na  b c\ty\nb c d\n"), (3, None)]
    spans = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), 3).select(
            "doc_id", "kept_text", "removed_spans"
        ),
        [(1, "a b c d", []), (2, " x\n\ny\n", spans), (3, None, [])],
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
