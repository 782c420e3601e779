"""Tests for the additive quality model, evaluated on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa

from curbline.llm import queries
from curbline.llm.quality_classifier import (
    fit_additive_model,
    score_quality,
    train_quality_model,
)
from curbline.llm.text_features import FEATURES, text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_features_match_expected_values_and_are_batch_independent():
    texts = [
        "Go on go on.\nGo on go on.\n#1",
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1, 50),
    ]
    batch_features = text_features(pa.array(texts))
    assert np.array_equal(
        batch_features, np.vstack([text_features(pa.array([text])) for text in texts])
    )
    expected = {
        "words": 9,
        "capitals": 2 / 28,
        "distinct_words": 5 / 9,
        "distinct_lines": 2 / 3,
    }
    assert expected.items() <= dict(zip(FEATURES, batch_features[0])).items()
    assert not batch_features[1].any()


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, len(FEATURES)))
    labels = (features[:, 2] * features[:, 5] > 0).astype(float)

    def accuracy(model):
        return np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:])

    interaction_model = fit_additive_model(features[:3000], labels[:3000])
    assert interaction_model.terms[len(FEATURES)].features == (FEATURES[2], FEATURES[5])
    assert accuracy(interaction_model) > 0.9
    assert (
        accuracy(fit_additive_model(features[:3000], labels[:3000], interactions=0))
        < 0.6
    )


def test_training_on_edge_cases_is_independent_of_partitioning(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 30)
                if n % 2
                else generate_text(n, 30).replace(" ", "$$$ ")
            ),
        )
        for n in range(200)
    ]
    rows += [rows[0], *((None, text) for text in EDGE_CASE_TEXTS)]
    label_rows = [
        *((n, n % 2) for n in range(150)),
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "label", "features", "score", "quality"
    )
    labels = create_df(spark, LABELS_SCHEMA, label_rows)
    scored, rescored = (
        score_quality(docs, train_quality_model(train_docs, labels, max_rows=100))
        for train_docs in (docs, docs.repartition(3))
    )
    assert_rows_equal(rescored, scores := scored.collect())
    assert len(scores) == len(rows) and all(0 < row.score < 1 for row in scores)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in scores
        if (row.doc_id or 0) >= 150
    )
    assert "Exchange" not in get_physical_plan(scored)


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, [(1, "text")])
    model = train_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
    assert_rows_equal(score_quality(docs, model).select("score"), [(0.5,)])
    assert score_quality(documents(spark, []), model).isEmpty()


def test_quality_scores_are_accurate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for quality in (0, 1):
        predicted = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predicted.count(quality) > 0.95 * len(predicted)
