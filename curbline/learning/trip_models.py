"""Generalized linear models for trip duration and tip probability.

Zones and hours have too many values for one coefficient each, so they use smoothed target
encoding. Fitting scans the trips twice: once to compute the encodings, and once to bin trips with
similar features. The regression then iterates over the weighted bins, whose number levels off as
the data grows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    posexplode,
    rint,
    try_divide,
    weekday,
)

from curbline.analytics.routes import VALID_DURATION_RANGE_SECONDS
from curbline.functions.codes import CARD_PAYMENT
from curbline.functions.numbers import finite_or_null
from curbline.functions.times import seconds_between
from curbline.operators.joins import broadcast_if_small
from curbline.operators.percentiles import exact_percentiles
from curbline.schemas import LOCATION_COLUMNS
from curbline.storage import materialize, scratch_folder

log = logging.getLogger(__name__)

MAX_TRIP_MILES = 100
FARE_CAP = 200.0

# A category with this many trips weights its own mean and the global mean equally.
_SMOOTHING_TRIPS = 8.0
_EFFECT_STEP, _MEASURE_STEP = 0.05, 0.25
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class TripModel:
    """A model specification, with the label and features given as expressions over trip columns.

    ``categories`` are nullable integer features, target-encoded using the mean ``outcome``.
    ``measure`` is a numeric feature with linear and quadratic terms. ``guess`` is the fallback
    prediction when there is no training data.
    """

    label: Column
    prediction: str
    family: str
    link: str
    categories: Sequence[Column]
    outcome: Column
    measure: Column
    guess: float

    @property
    def effect_names(self) -> list[str]:
        """The name of the target-encoded column for each categorical feature."""
        return [f"effect_{index}" for index in range(len(self.categories))]


@dataclass(frozen=True)
class FittedTripModel:
    """A model with its materialized target encodings (``effects``) and fitted ``regression``."""

    model: TripModel
    effects: DataFrame
    regression: PipelineModel | None

    def predict(self, trips: DataFrame) -> DataFrame:
        """Return the trips with the prediction column appended."""
        if self.regression is None:
            return trips.withColumn(self.model.prediction, lit(self.model.guess))
        predictions = self.regression.transform(
            _with_features(self.model, self.effects, trips)
        )
        return predictions.select(*trips.columns, self.model.prediction)


def fit(model: TripModel, trips: DataFrame) -> FittedTripModel:
    """Fit the target encodings and the regression on all the given trips."""
    encodings = materialize(_fit_target_encoding(model, trips))
    if encodings.isEmpty():
        log.warning("There are no trips to learn %s from.", model.prediction)
        return FittedTripModel(model, encodings, regression=None)

    feature_columns = [*model.effect_names, "measure", "square"]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    regression = GeneralizedLinearRegression(
        family=model.family,
        link=model.link,
        weightCol="trips",
        predictionCol=model.prediction,
        regParam=1e-4,
        tol=0.01,
    )
    train_df = _with_features(model, encodings, trips).withColumn("label", model.label)
    with scratch_folder(trips.sparkSession, "training") as scratch_dir:
        binned_df = materialize(
            _aggregate_by_feature_bin(train_df, model.effect_names),
            scratch_dir / "groups",
        )
        return FittedTripModel(
            model, encodings, Pipeline(stages=[assembler, regression]).fit(binned_df)
        )


def _fit_target_encoding(model: TripModel, trips: DataFrame) -> DataFrame:
    """Compute the smoothed mean outcome minus the global mean, per ``category`` and ``value``."""
    category_values = posexplode(array(*model.categories)).alias("category", "value")
    total = col("total")
    count = col("trips")
    category_window = Window.partitionBy("category")
    global_mean = F.sum(total).over(category_window) / F.sum(count).over(
        category_window
    )
    encoding = (total - count * global_mean) / (count + _SMOOTHING_TRIPS)
    return (
        trips.withColumn("outcome", model.outcome)
        .select(category_values, "outcome")
        .groupBy("category", "value")
        .agg(F.sum("outcome").alias("total"), F.count("*").alias("trips"))
        .select("category", "value", encoding.alias("effect"))
    )


def _with_features(
    model: TripModel, encodings: DataFrame, trips: DataFrame
) -> DataFrame:
    """Add the target-encoded and polynomial features. Null or unseen categories encode as 0."""
    for index, name in enumerate(model.effect_names):
        category_encodings = encodings.filter(col("category") == index).select(
            "value", "effect"
        )
        lookup = broadcast_if_small(category_encodings.toDF("_value", name))
        trips = trips.join(lookup, model.categories[index] == lookup["_value"], "left")
    polynomial_terms = {
        "measure": model.measure,
        "square": model.measure * model.measure,
    }
    return (
        trips.drop("_value")
        .fillna(0.0, model.effect_names)
        .withColumns(polynomial_terms)
    )


def _aggregate_by_feature_bin(
    df: DataFrame, encoded_columns: Sequence[str]
) -> DataFrame:
    bin_widths = dict.fromkeys(encoded_columns, _EFFECT_STEP) | {
        "measure": _MEASURE_STEP
    }
    bin_keys = [
        floor(col(name) / width).alias(f"{name}_step")
        for name, width in bin_widths.items()
    ]
    means = [avg(name).alias(name) for name in (*bin_widths, "square", "label")]
    return df.groupBy(bin_keys).agg(*means, F.count("*").alias("trips"))


def build_duration_model() -> TripModel:
    """Define a gamma regression of trip duration on distance and mean pace by zone and hour."""
    seconds = col("actual_seconds")
    distance = col("trip_distance")
    is_weekend = (weekday("pickup_datetime") >= 5).cast("int")
    return TripModel(
        label=seconds,
        prediction="predicted_seconds",
        family="gamma",
        link="log",
        categories=[
            *map(col, LOCATION_COLUMNS),
            hour("pickup_datetime") + is_weekend * 24,
        ],
        # Pickup and dropoff overhead takes about as long as driving half a mile.
        outcome=ln(seconds / (distance + 0.5)),
        measure=ln(distance + 0.1),
        guess=600.0,
    )


def build_tip_model(fare_cap: float = FARE_CAP) -> TripModel:
    """Define a logistic regression of tipping on the fare and the tip rates by zone and hour.

    Fares are capped at ``fare_cap``, so that data entry errors cannot distort the fit.
    """
    tipped = col("tipped").cast("double")
    return TripModel(
        label=tipped,
        prediction="tip_probability",
        family="binomial",
        link="logit",
        categories=[*map(col, LOCATION_COLUMNS), hour("pickup_datetime")],
        outcome=tipped,
        measure=log1p(least("fare_amount", lit(fare_cap))),
        guess=0.5,
    )


def prepare_duration_dataset(trips: DataFrame) -> DataFrame:
    """Select trips with a plausible distance and duration, and add the ``actual_seconds`` label."""
    distance = col("trip_distance")
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    return (
        trips.filter((distance > 0) & (distance <= MAX_TRIP_MILES))
        .filter(seconds.between(*VALID_DURATION_RANGE_SECONDS))
        .select(
            "pickup_datetime",
            *LOCATION_COLUMNS,
            distance,
            seconds.alias("actual_seconds"),
        )
    )


def prepare_tip_dataset(trips: DataFrame) -> DataFrame:
    """Select trips paid by card, the only ones with recorded tips, and add the ``tipped`` label.

    The tip and total amounts are dropped to prevent target leakage.
    """
    tip = finite_or_null("tip_amount")
    return (
        trips.filter(
            (col("payment_type") == CARD_PAYMENT) & isnotnull("pickup_datetime")
        )
        .filter((finite_or_null("fare_amount") > 0) & (tip >= 0))
        .select(
            "pickup_datetime",
            *LOCATION_COLUMNS,
            "fare_amount",
            (tip > 0).alias("tipped"),
        )
    )


def evaluate_duration_predictions(
    predictions: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return one row with the mean absolute error of the model and a training-median baseline."""
    median = exact_percentiles(train_df, [], "actual_seconds", {"median": 50}).select(
        "median"
    )
    actual = col("actual_seconds")
    return predictions.withColumn("median", median.scalar()).agg(
        avg(F.abs(actual - col("predicted_seconds"))).alias("model_error"),
        avg(F.abs(actual - col("median"))).alias("baseline_error"),
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with ``auc``, the probability that a tipped trip outscores an untipped one.

    Scores are first binned to four decimal places, so at most 10,001 rows are sorted.
    """
    tipped = col("tipped")
    untipped = col("untipped")
    score_counts = predictions.groupBy(
        rint(col("tip_probability") * _SCORE_BINS).alias("score")
    ).agg(
        count_if(tipped).cast("double").alias("tipped"),
        count_if(~tipped).cast("double").alias("untipped"),
    )
    negatives_below = F.sum(untipped).over(Window.orderBy("score")) - untipped / 2
    auc = try_divide(F.sum(tipped * col("beaten")), F.sum(tipped) * F.sum(untipped))
    return score_counts.withColumn("beaten", negatives_below).agg(auc.alias("auc"))
