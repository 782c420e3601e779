"""Tests for cross-entropy scores against leave-one-out reference models."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import avg, col

from curbline.llm import queries
from curbline.llm.cross_entropy import PRIOR_WEIGHT, cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_data_dir


def reference_cross_entropy(tokens, corpus, vocabulary_size):
    unigrams = Counter(token for doc in corpus for token in doc[1:])
    bigrams = Counter(bigram for doc in corpus for bigram in pairwise(doc))

    def bigram_prob(previous, token):
        unigram_prob = (unigrams[token] + 1) / (unigrams.total() + vocabulary_size)
        return (bigrams[previous, token] + PRIOR_WEIGHT * unigram_prob) / (
            unigrams[previous] + PRIOR_WEIGHT
        )

    return -sum(math.log2(bigram_prob(*bigram)) for bigram in pairwise(tokens)) / (
        len(tokens) - 1
    )


def expected_scores(rows, min_count=2):
    docs = [(split_words(ascii_lower(text)), lang == "en") for _, text, lang in rows]
    counts = Counter(word for words, in_target in docs if in_target for word in words)
    vocabulary = {word for word, count in counts.items() if count >= min_count}
    docs = [
        (["", *(word if word in vocabulary else " " for word in words), ""], in_target)
        for words, in_target in docs
    ]
    for i, (tokens, in_target) in enumerate(docs):
        train_docs = docs[:i] + docs[i + 1 :]
        target_loss = reference_cross_entropy(
            tokens,
            [doc for doc, doc_in_target in train_docs if doc_in_target],
            len(vocabulary) + 2,
        )
        background_loss = reference_cross_entropy(
            tokens, [doc for doc, _ in train_docs], len(vocabulary) + 2
        )
        yield rows[i][0], in_target, len(
            tokens
        ) - 1, target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize(
    ("min_count", "sizes"), [(2, {}), (25, {"block_bytes": 400, "fan_out": 3})]
)
def test_multi_block_scores_match_reference(spark, min_count, sizes):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdEFGhijkl", range(1, 13), k=n)) for n in range(40)
    ]
    rows = [
        (n % 45 or None, text, ("en", "de", None)[n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [(50, text, "en") for text in EDGE_CASE_TEXTS * 2]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "in_target", "block"
    ).repartition(3)
    scores_df = cross_entropy_difference(
        docs_df, col("lang") == "en", min_count=min_count, **sizes
    )
    assert_rows_equal(scores_df, expected_scores(rows, min_count))


def test_vocabulary_over_one_million_words_is_not_truncated(spark):
    num_words = 1_200_000
    text = " ".join(map(str, range(num_words)))
    docs_df = documents(spark, [(1, text, "en"), (2, text, "en"), (3, None, "de")])
    scores_df = cross_entropy_difference(docs_df, col("lang") == "en")
    eos_unigram_prob = (2 + 1) / (2 * (num_words + 1) + num_words + 2)
    expected_loss = -math.log2(PRIOR_WEIGHT * eos_unigram_prob / (2 + PRIOR_WEIGHT))
    assert_rows_equal(
        scores_df.filter("doc_id = 3").select("target_loss"), [(expected_loss,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b", "de"), (2, None, "de")]])
def test_handles_input_without_target_documents(spark, rows):
    scores_df = cross_entropy_difference(documents(spark, rows), col("lang") == "en")
    assert_rows_equal(scores_df, expected_scores(rows))


def test_low_quality_documents_score_worse_outside_target_set(spark):
    data_dir = get_data_dir("sf0.01")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    non_target_df = (
        queries.target_likeness(spark, data_dir)
        .filter("not in_target")
        .join(labels_df, "doc_id")
    )
    mean_scores = dict(non_target_df.groupBy("quality").agg(avg("score")).collect())
    assert mean_scores[0] > mean_scores[1]
