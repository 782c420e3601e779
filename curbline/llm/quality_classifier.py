"""An interpretable quality classifier: a generalised additive model with pairwise interactions.

The log-odds of good quality are a sum of lookup tables, one per text feature and one per selected
feature pair. Training follows Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with
Pairwise Interactions" (2013): cyclic boosting adds a shallow tree to each term's table in turn,
first for the main effects, then for the pairs that best explain the residuals.

Spark draws the training sample and computes its features. Scoring is a scan without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from curbline.llm.arrays import to_list_array
from curbline.llm.tasks import apply_text_udf
from curbline.llm.text_features import FEATURES, text_features
from curbline.operators.joins import broadcast_if_small
from curbline.storage import materialize, scratch_folder

MAX_TRAINING_ROWS = 100_000

# Bins per feature, keyed by the number of features in the term.
_BINS = {1: 128, 2: 16}
_LEARNING_RATE = 0.05
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, each binned by its ``edges``."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's index into the flattened table."""
        columns = (rows[:, FEATURES.index(name)] for name in self.features)
        bin_indices = [
            np.searchsorted(edges, column) for edges, column in zip(self.edges, columns)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class QualityModel:
    """A fitted additive model: an intercept and its terms, a few kilobytes in total."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_gain(sums: np.ndarray) -> np.ndarray:
    """Compute the loss reduction per leaf. ``sums`` stacks residual and Hessian sums on axis 0."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _fit_leaf(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2_PENALTY))


def _fit_feature_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return its value for each bin."""
    if depth == 0 or sums.shape[1] < 2:
        return _fit_leaf(sums)
    left_sums = sums.cumsum(axis=1)
    split = 1 + np.argmax(
        (_compute_gain(left_sums) + _compute_gain(left_sums[:, -1:] - left_sums))[:-1]
    )
    return np.concatenate(
        [_fit_feature_tree(child, depth - 1) for child in np.split(sums, [split], 1)]
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value per cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    row, column = np.unravel_index(
        np.argmax(sum(map(_compute_gain, quadrants))), sums.shape[1:]
    )
    halves = np.split(sums, [row + 1], 1)
    return np.block(
        [
            [_fit_leaf(part) for part in np.split(half, [column + 1], 2)]
            for half in halves
        ]
    )


class _Booster:
    """Newton boosting of logistic loss over the cells of lookup tables."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, intercept: float):
        self._rows = np.asfortranarray(rows)
        self._labels = labels
        self._log_odds = np.full(len(labels), intercept)
        self._edges = {
            (name, n_features): self._bin_edges(column, n_bins)
            for name, column in zip(FEATURES, self._rows.T)
            for n_features, n_bins in _BINS.items()
        }

    @staticmethod
    def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
        """Compute roughly equal-frequency bin edges, at midpoints between observed values."""
        distinct = np.unique(values)
        quantiles = np.unique(
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
        quantiles = quantiles[quantiles < distinct[-1]]
        return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2

    def new_term(self, *features: str) -> Term:
        edges = tuple(self._edges[name, len(features)] for name in features)
        return Term(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        probs = _sigmoid(self._log_odds)
        weights = (self._labels - probs, probs * (1 - probs))
        sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
        return np.reshape(sums, (2, *term.table.shape))

    def promise(self, pair_term: Term) -> float:
        """Estimate the loss reduction from fitting one tree on a feature pair."""
        sums = self._sums(pair_term, pair_term.cells(self._rows))
        return (sums[0] * _fit_interaction_tree(sums)).sum()

    def boost(self, terms: Sequence[Term], fit_tree: Callable, cycles: int) -> None:
        """Run ``cycles`` boosting rounds, each adding one shallow tree to every term's table."""
        term_cells = [(term, term.cells(self._rows)) for term in terms]
        for term, cells in term_cells * cycles:
            update = _LEARNING_RATE * fit_tree(self._sums(term, cells))
            term.table[...] += update
            self._log_odds += update.ravel()[cells]


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, cycles: int = 80, interactions: int = 8
) -> QualityModel:
    """Fit a model to rows of ``FEATURES`` and labels between 0 and 1."""
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(labels):
        return QualityModel(intercept, ())
    booster = _Booster(rows, labels, intercept)
    main_effects = [booster.new_term(name) for name in FEATURES]
    booster.boost(main_effects, _fit_feature_tree, cycles)
    candidates = (booster.new_term(*pair) for pair in combinations(FEATURES, 2))
    pair_terms = sorted(candidates, key=booster.promise, reverse=True)[:interactions]
    booster.boost(pair_terms, _fit_interaction_tree, cycles // 2)
    return QualityModel(intercept, (*main_effects, *pair_terms))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    **fit_kwargs: int,
) -> QualityModel:
    """Train a model on the text of ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The model is fitted on the driver, on the features of at most ``max_rows`` labelled documents,
    sampled by a hash of their ids. Features are derived from the text only.

    Labels with a null id or quality, or with no matching document, are ignored. Multiple labels for
    one id are averaged, and documents are deduplicated. With no labels, every score is 0.5.
    """
    spark = docs.sparkSession
    id_hash = xxhash64("doc_id")

    def extract_features(texts: pa.StringArray) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), text_features(texts).ravel()
        )

    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(col("quality").cast("double")).alias("label"))
    with scratch_folder(spark, "training") as scratch:
        sampled_labels = materialize(
            doc_labels.orderBy(id_hash).limit(max_rows), scratch / "labels"
        )
        examples = docs.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        features = apply_text_udf(spark, extract_features, "array<double>").alias(
            "features"
        )
        examples = examples.select("doc_id", "label", features).distinct()
        sample = examples.orderBy(id_hash, "features").limit(max_rows).toArrow()
    rows = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(rows, sample["label"].to_numpy(), **fit_kwargs)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the row's ``text`` is of good quality.

    Null text is scored as an empty string, long texts are not truncated, and identical texts get
    the same score. Empty input gives empty output.
    """

    def score_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(model.predict(text_features(texts)))

    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, score_batch, "double")
    )
