"""Mergeable quantile sketches of non-negative numbers, stored as ``bucket`` and ``count`` rows.

Buckets grow geometrically, as in Masson, Rim and Lee, "DDSketch" (2019), so every quantile has a
bounded relative error. Merging sums the counts, so it is lossless and order-independent. Randomised
sketches would make thresholds, and therefore filtering decisions, vary between runs.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    ln,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005
# Smaller values are clamped into the lowest bucket.
_MIN_VALUE = 1e-9
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a quantile sketch of ``value_col`` for each key, ignoring nulls."""
    bucket = ceil(
        ln(greatest(value_col, lit(_MIN_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.dropna(subset=value_col).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained or per-batch sketches into one sketch per key."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and a nearest-rank quantile estimate per named probability.

    A sketch has only 230 buckets per order of magnitude, so it is collected into a single row.
    """

    def quantile(probability: float) -> Column:
        rank = greatest(probability * col("count"), lit(1))

        def accumulate(acc: Column, entry: Column) -> Column:
            updated = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] < rank, updated).otherwise(acc)

        initial = struct(lit(0), lit(0)).cast("struct<bucket: bigint, count: bigint>")
        bucket = aggregate("buckets", initial, accumulate)["bucket"]
        return F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) * (1 - RELATIVE_ERROR)

    buckets = sort_array(collect_list(struct("bucket", "count"))).alias("buckets")
    collected_df = sketches_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), buckets
    )
    return collected_df.select(
        *keys, "count", *(quantile(q).alias(name) for name, q in probabilities.items())
    )
