"""Mix sources to target weights by Pareto order sampling, using only DataFrame operations.

A source with a sampling rate of 1.4 contributes one guaranteed copy of every document. The
remaining 0.4 is a fixed-size sample, drawn as in Rosén, "On Sampling with Probability Proportional
to Size" (1997): each document is ranked by random odds divided by its inclusion odds, and the
lowest ranks are selected.

No source is fully sorted. Its cutoff rank is found from a histogram of its ranks and then from the
bin containing the cutoff; both are about the square root of the source's row count in size. A
document's rank depends only on its own row and its source's plan, so applying the cutoff shuffles
no text. Only the targets are computed in a single task, from one row per source.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from curbline.llm.columns import unused_column_name, with_lookup, word_count
from curbline.storage import materialize, scratch_folder

# Word count at which the default preference is half that of a very long document.
_HALF_PREFERENCE_WORDS = 50
_MIN_PREFERENCE = 1e-6


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Map each source to its weight, defaulting to zero for unlisted sources."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, weights))[source_idx % len(weights)]


def _draw_sampling_values(preference: Column | None, seed: int) -> Column:
    """Return a row's ``preference`` and ``uniform`` random draw, both strictly between 0 and 1."""
    if preference is None:
        preference = col("size") / (col("size") + _HALF_PREFERENCE_WORDS)
    eps = lit(_MIN_PREFERENCE)
    preference = least(greatest(nanvl(preference.cast("double"), eps), eps), 1 - eps)
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return struct(
        preference.alias("preference"), ((hash_bits + 0.5) / 2.0**52).alias("uniform")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity.

    Uses water-filling: with sources ordered by saturation point, each implies a level of words per
    unit of weight, assuming only the preceding ones are saturated. The true level is the maximum.
    """
    capacity = col("source_size") * float(max_copies)
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(global_window) * budget - zeroifnull(
        F.sum(capacity).over(preceding)
    )
    weight_left = F.sum("weight").over(global_window) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    level = when(col("weight") > 0, try_divide(words_left, weight_left))
    allocation = zeroifnull(F.max("level").over(global_window)) * col("weight")
    return sources.withColumn("level", level).withColumn(
        "target", least(capacity, allocation)
    )


def _build_sampling_plans(
    draws: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies (``certain``) and sampling parameters.

    The inclusion probability is ``base + slope * preference``: the steepest line that stays between
    0 and 1 and yields the remaining words in expectation. ``quota`` is the sample size, in units of
    ``mass``.
    """

    def preference_weighted_sum(col_name: str) -> Column:
        # Decimal addition is order-independent, so reruns are bit-for-bit reproducible.
        return F.sum((col("preference") * col(col_name)).cast("decimal(28,9)")).cast(
            "double"
        )

    sources = draws.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.sum("mass").alias("total_mass"),
        preference_weighted_sum("mass").alias("preferred_mass"),
        try_divide(preference_weighted_sum("size"), F.sum("size")).alias("mean"),
        ceil(sqrt(count("*"))).alias("bins"),
    )
    sources = sources.withColumn("source", col("key.source"))
    sources = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    rate = zeroifnull(try_divide("target", "source_size"))
    fraction = rate - floor(rate)
    mean = col("mean")
    slope = least(fraction / mean, (1 - fraction) / (1 - mean))
    intercept = fraction - slope * mean
    quota = F.round(intercept * col("total_mass") + slope * col("preferred_mass")).cast(
        "bigint"
    )
    sampling_cols = {
        "certain": floor(rate),
        "base": intercept,
        "slope": slope,
        "quota": quota,
    }
    plans = _allocate_budget(sources, budget, max_copies).withColumns(sampling_cols)
    return plans.select("key", "source_size", "target", "bins", *sampling_cols)


def _pareto_rank(draw: Column, plan: Column) -> Column:
    """Return random odds divided by inclusion odds, or null if the source needs no sample."""
    uniform = draw["uniform"]
    inclusion_prob = plan["base"] + plan["slope"] * draw["preference"]
    return try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)


def _find_quota_boundary(draws: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each source's cumulative mass reaches its quota.

    The result includes the mass at that value and the quota remaining for it.
    """
    preceding = (
        Window.partitionBy("key")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        draws.groupBy("key", "quota", order_col)
        .agg(F.sum("mass").alias("mass"))
        .withColumn("quota", col("quota") - zeroifnull(F.sum("mass").over(preceding)))
        .filter(col("quota").between(1, col("mass")))
    )


def _compute_rank_cutoffs(draws: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each cutoff rank (``cut``) and whether including it gets closer to the quota."""
    rank_inputs = struct("uniform", "preference", "base", "slope")
    rank = col("rank")
    ranked = (
        with_lookup(draws, col("key"), plans)
        .filter(col("quota") > 0)
        .withColumn("rank", _pareto_rank(rank_inputs, rank_inputs))
        .withColumn("bin", floor(rank / (1 + rank) * col("bins")))
    )
    cutoff_bins = _find_quota_boundary(ranked, "bin").select(
        "key", col("bin").alias("last"), "quota"
    )
    candidates = with_lookup(ranked, col("key"), materialize(cutoff_bins)).filter(
        "bin = last"
    )
    return _find_quota_boundary(candidates, "rank").select(
        "key",
        rank.alias("cut"),
        (2 * col("quota") >= col("mass")).alias("cut_is_taken"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    *,
    preference: Column | None = None,
    fixed: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target`` and the row's ``copies``.

    ``budget`` times the total word count is allocated to sources by ``weight``, an expression over
    ``source`` and ``source_size``. Each source is capped at ``max_copies`` times its word count,
    and the excess is redistributed. ``preference``, from 0 to 1, biases the inclusion probabilities
    within a source, by default against short documents. With ``fixed="words"`` the sample is within
    half a document of the target. With ``fixed="documents"`` it meets the target in expectation.

    Null text has zero words, a null source is a separate source, and a null weight or preference is
    treated as zero. A source with no words gets no copies. Rows with the same ``doc_id``, ``text``
    and ``source`` share a random draw, so they get the same number of copies. Text is never
    truncated, results are deterministic under any partitioning, and empty input gives empty output.
    """
    source_key = struct("source")
    draw = _draw_sampling_values(preference, seed)
    mass = {"words": col("size"), "documents": lit(1)}[fixed]
    docs_with_size = docs.withColumn("size", word_count("text"))
    draws = docs_with_size.select(
        source_key.alias("key"), "size", mass.alias("mass"), draw.alias("draw")
    )
    with scratch_folder(docs.sparkSession, "mix") as scratch:
        draws = materialize(
            draws.select("key", "size", "mass", "draw.*"), scratch / "draws"
        )
        plans = materialize(
            _build_sampling_plans(draws, weight, budget, max_copies), scratch / "plans"
        )
        plans = materialize(
            plans.join(_compute_rank_cutoffs(draws, plans), "key", "left")
        )

    def apply_plan(plan: Column) -> Column:
        rank = _pareto_rank(draw, plan)
        is_sampled = (rank < plan["cut"]) | (
            (rank == plan["cut"]) & plan["cut_is_taken"]
        )
        copies = plan["certain"] + when(is_sampled, 1).otherwise(0)
        totals = (plan[name].alias(name) for name in ("source_size", "target"))
        return struct(*totals, copies.alias("copies"))

    return with_lookup(docs_with_size, source_key, plans, apply_plan)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    **sampling_kwargs,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the ``copies`` count from ``plan_mix``."""
    row_col = unused_column_name(docs)
    planned = plan_mix(
        docs.withColumn(row_col, struct("*")),
        weight,
        budget,
        max_copies,
        **sampling_kwargs,
    )
    return planned.select(inline(array_repeat(row_col, col("copies").cast("int"))))
