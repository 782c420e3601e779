"""Adjust partition counts for small inputs. Large inputs are returned unchanged."""

from pyspark.sql import DataFrame

from curbline.session import core_count
from curbline.storage import estimated_bytes

# Spark's file splits are at least 4 MB, so below this size per core half of the cores stay idle.
_TARGET_BYTES_PER_CORE = 2 << 20
# Below this much compressed text, task startup takes longer than parsing.
_MIN_BYTES_PER_TASK = 256 << 10
_ONE_TASK_BYTES = 1 << 20


def repartition_for_parsing(text_df: DataFrame) -> DataFrame:
    """Repartition text before parsing if its file scan would leave cores idle."""
    size_bytes = estimated_bytes(text_df)
    num_cores = core_count(text_df.sparkSession)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes > num_cores * _TARGET_BYTES_PER_CORE:
        return text_df
    return text_df.repartition(num_partitions)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a table of at most 1 MB to one partition so it can be grouped without a shuffle."""
    return df.coalesce(1) if estimated_bytes(df) <= _ONE_TASK_BYTES else df
