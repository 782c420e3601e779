"""Tests for Wu-Manber search against brute-force matching. The benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import decontamination
from curbline.llm.decontamination import WuManber, drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
symbol_lists = st.lists(st.integers(0, 2), min_size=6, max_size=300)


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text, items):
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def find_match_offsets(source, text, length):
    matcher = WuManber(np.uint32(source), np.arange(len(source) - length + 1), length)
    return sorted(set(matcher.find(np.uint32(text))[0]))


@settings(deadline=None)
@given(symbol_lists, symbol_lists, st.integers(1, 6))
def test_search_matches_brute_force(source, text, length):
    patterns = [
        source[start : start + length] for start in range(len(source) - length + 1)
    ]
    expected = [
        start for start in range(len(text)) if text[start : start + length] in patterns
    ]
    assert find_match_offsets(source, text, length) == expected


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "HASH_MULTIPLIER", np.uint64(0))
    assert find_match_offsets([1, 2, 3, 4, 5], [9, 2, 3, 4, 5, 1, 2, 3, 5], 4) == [1]


def test_shift_table_prunes_most_positions_in_unrelated_text():
    source, text = np.random.default_rng(0).integers(0, 1000, (2, 50_000), np.uint32)
    assert len(WuManber(source, np.arange(1000), 10).candidates(text)) < len(text) / 100


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_edge_cases_match_reference_in_single_and_multiple_passes(spark, index_bytes):
    rng = random.Random(4)
    question = generate_text(1, 25)
    items = [
        (9, question),
        (10, question[20:]),
        (9, "É x"),
        (None, "nameless item"),
        (3, None),
    ]
    items += [(4, "?!"), (5, "one"), (6, " ".join(rng.choices("ab", k=30)))]
    fragments = [" ".join(question.split()[:9]), " ".join(question.split()[9:18])]
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        question.upper().replace(" ", "_\n"),
        "é x, É X",
        "Nameless-item",
    ]
    texts += [
        f"{generate_text(2, 5000)} {question}",
        " ".join(rng.choices("ab", k=2000)),
        "one",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "hit_words"
    )
    result_df = find_contamination(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, items), index_bytes=index_bytes
    )
    assert_rows_equal(
        result_df.select("text", "n_words", "hit_words", "item_ids", "contaminated"),
        [(text, *reference_contamination(text, items)) for text in texts],
    )


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, "clean"), (1, "clean"), (2, None), (1, "the secret answer")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "contaminated", "n_words"
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, "Secret answer")])
    )
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_rows_equal(clean_df, docs_df.collect()[:3])


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "text")])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "text")])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
