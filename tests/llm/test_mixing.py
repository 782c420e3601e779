"""Tests for source mixing against iterative budget reallocation and sort-based Pareto sampling."""

from collections import defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import avg, col, lit, when, xxhash64

from curbline.llm import queries
from curbline.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir, get_physical_plan


def reference_mixture_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    remaining, targets = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (capped := [name for name in shares if shares[name] > 2 * sizes[name]]):
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def assert_near_targets(rows, slack=0.5):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in reference_mixture_targets(sizes).items():
        source_rows = by_source[name]
        assert all(
            row.source_size == sizes[name] and row.copies in (0, 1, 2)
            for row in source_rows
        )
        assert all(row.target == pytest.approx(target) for row in source_rows)
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= slack * max(row.size for row in source_rows) + 1
        )


@pytest.fixture(scope="module")
def one_source(spark):
    return documents(
        spark, [(n, "word " * (1 + n % 97), "en", "web") for n in range(2000)]
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark):
    mix = queries.source_mix(spark, get_data_dir("sf0.01"))
    assert_near_targets(mix.collect())
    assert "Python" not in get_physical_plan(mix)


def test_plan_mix_handles_edge_case_rows_and_sources(spark):
    sources = cycle(["b", "a", "Z", None, "é", "\uffff", "🙂"])
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 5 + n) for n in range(60))]
    rows = [(n or None, text, None, next(sources)) for n, text in enumerate(texts)]
    rows += [rows[-1], (99, None, None, "wordless")]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "target", "weight", "rank"
    )
    planned = plan_mix(docs, cyclic_weights(5, 2, 1), 1.5).collect()
    assert len(planned) == len(rows)
    assert all(
        row.size == len(split_words(row.text)) and row.rank == "mine" for row in planned
    )
    assert_near_targets(planned, slack=1)


@pytest.mark.parametrize("fixed", ["words", "documents"])
def test_sample_is_prefix_of_pareto_ranking(one_source, fixed):
    hashed = one_source.withColumn(
        "bits", xxhash64(lit(0), "doc_id", "text")
    ).repartition(5)
    rows = plan_mix(hashed, lit(1), 1.3, fixed=fixed).collect()
    preference = {row.doc_id: row.size / (row.size + 50) for row in rows}
    shortfall = 0.3 * sum(row.size for row in rows)
    scale = shortfall / sum(preference[row.doc_id] * row.size for row in rows)

    def pareto_rank(row):
        uniform = ((row.bits % 2**64 >> 12) + 0.5) / 2**52
        probability = scale * preference[row.doc_id]
        return uniform / (1 - uniform) / (probability / (1 - probability))

    rows.sort(key=pareto_rank)
    errors = [
        abs(total - shortfall)
        for total in accumulate((row.size for row in rows), initial=0)
    ]
    sizes = {
        "words": errors.index(min(errors)),
        "documents": round(scale * sum(preference.values())),
    }
    assert [row.copies for row in rows] == [2] * sizes[fixed] + [1] * (
        len(rows) - sizes[fixed]
    )


def test_sampling_rate_is_proportional_to_preference(one_source):
    is_even = col("doc_id") % 2 == 0
    planned = plan_mix(
        one_source, lit(1), 0.4, preference=when(is_even, 0.9).otherwise(0.3)
    )
    sampling_rates = dict(planned.groupBy(is_even).agg(avg("copies")).collect())
    assert sampling_rates == pytest.approx({True: 0.6, False: 0.2}, abs=0.04)


def test_mix_sources_upsamples_full_rows_and_drops_unweighted_sources(spark):
    rows = [(1, "a b", "en", "kept"), (2, "c d", None, None), (3, "e f", "en", "other")]
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies")
    mixed = mix_sources(docs, named_weights({"kept": 2, None: 1}))
    first, second, _ = docs.collect()
    assert mixed.columns == docs.columns
    assert_rows_equal(mixed, [first, first, second])


def test_empty_input_returns_empty_result(spark):
    assert mix_sources(documents(spark, []), cyclic_weights(1)).isEmpty()
