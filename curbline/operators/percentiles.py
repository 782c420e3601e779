"""Compute exact percentiles without loading entire groups into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count`` and exact discrete percentiles of an integer column for each key.

    ``percentiles`` maps output column names to percentages. Each result is the smallest value
    whose cumulative count reaches that percentage of the key's rows. Null values are ignored.

    Rows are counted per value before any shuffle, and the cumulative sum runs over those counts.
    For a measure such as seconds, the number of distinct values levels off as the row count grows.
    """
    counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts.withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "row_count": F.sum("count").over(full_window),
        }
    )
    scaled_running_count = col("reached") * 100
    row_count = col("row_count")
    return cumulative_counts.groupBy(*keys, "row_count").agg(
        *(
            F.min(
                when(scaled_running_count >= row_count * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
