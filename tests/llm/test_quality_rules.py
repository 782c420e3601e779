"""Tests for text metrics, quantile sketch accuracy and adaptive outlier thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, col

from curbline.llm import queries, sketches
from curbline.llm.quality_rules import (
    drop_low_quality,
    evaluate_document_quality,
    measure,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(8)}
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_markup_text(seed):
    return " ".join(f"<{word}>" for word in generate_words(seed, 40))


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "#\r\n", " \n"]
    texts = [
        "".join(rng.choices(fragments, [9, 4, 2, 1, 1], k=length))
        for length in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 30_000)} {generate_text(1, 20_000)}",
    ]
    metrics = measure(documents(spark, enumerate(texts)))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(metrics.select("doc_id", *COUNT_COLUMNS), expected)
    assert not any(
        node in get_physical_plan(metrics) for node in ("Exchange", "Python")
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(100))
    df = create_df(spark, "part bigint, value double", [*enumerate(values), (0, None)])
    partial_sketches = sketches.build_quantile_sketches(
        df.withColumn("part", col("part") % 7), ["part"], "value"
    )
    probabilities = {"zero": 0.01, "low": 0.25, "high": 0.99}
    count, *estimates = sketches.estimate_quantiles(
        sketches.merge(partial_sketches, []), [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values)
    assert estimates == pytest.approx(exact, rel=sketches.RELATIVE_ERROR, abs=1e-8)


def test_outlier_thresholds_adapt_to_each_group(spark):
    baseline = [(0, generate_text(n, 40), "en", "books") for n in range(700)]
    baseline += [
        (0, generate_markup_text(n), lang, "code")
        for n in range(100)
        for lang in ("en", "xx")
    ]
    groups = [
        ("en", "code"),
        ("en", "books"),
        ("xx", "rare"),
        ("en", "rare"),
        (None, None),
    ]
    probes = [
        (n, generate_markup_text(-1), *group) for n, group in enumerate(groups, 1)
    ]
    verdicts = evaluate_document_quality(documents(spark, baseline + probes))
    assert_rows_equal(
        verdicts.select(
            "doc_id", "kept", array_contains("outliers", "symbols")
        ).distinct(),
        [(doc_id, doc_id in (0, 1, 3), doc_id in (2, 4, 5)) for doc_id in range(6)],
    )


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(spark):
    good = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, generate_text(2, 50)),
    ]
    bad = [
        (1, generate_text(1, 19)),
        (None, "again " * 50),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    docs = with_conflicting_columns(
        documents(spark, good + bad), "kept", "n_words", "group"
    )
    assert_rows_equal(drop_low_quality(docs), docs.collect()[: len(good)])


def test_base_rules_allow_at_most_thirty_percent_repeated_words(spark):
    rows = [
        (gap, f"{generate_text(3, 15)} {generate_text(4, gap)} {generate_text(3, 15)}")
        for gap in (69, 70)
    ]
    verdicts = evaluate_document_quality(documents(spark, rows))
    assert_rows_equal(
        verdicts.select("doc_id", "base_failed"), [(69, True), (70, False)]
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_quality_verdicts_match_reference_counts_and_labels(spark):
    data_dir = get_data_dir("sf0.01")
    texts = dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    labels = dict(
        queries.read_corpus_table(spark, data_dir, "labels").drop("toxic").collect()
    )
    kept_by_label = {0: [], 1: [], None: []}
    for row in queries.quality_verdicts(spark, data_dir).collect():
        assert row[1:6] == reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
        if not row.base_failed:
            kept_by_label[labels.get(row.doc_id)].append(row.kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.2
