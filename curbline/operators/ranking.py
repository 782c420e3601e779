"""Deterministic ordering operators: deduplication by key, top-k and ranking.

A sort order is a sequence of column names, which sort ascending, and sort expressions such as
``F.desc("trips")``. Nulls sort last in both cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number

SortOrder = Sequence[str | Column]


def _sort_columns(order_by: SortOrder) -> list[Column]:
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. Nulls in keys group like any other value.

    Spark also applies this limit before the shuffle, so each task emits at most ``k`` rows for a
    skewed key. List the highest-cardinality key first to speed up sort comparisons.
    """
    window = Window.partitionBy(*keys).orderBy(*_sort_columns(order_by))
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row for each key in the given sort order."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_rank(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort the rows and add a 1-based row number as ``place``.

    The window runs in a single partition, so use this only for small results, such as one row per
    zone or borough.
    """
    return df.withColumn(
        "place", row_number().over(Window.orderBy(*_sort_columns(order_by)))
    )


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, using a bounded heap in each task instead of a full sort."""
    return df.orderBy(*_sort_columns(order_by)).limit(k)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value of ``column``."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())
