"""Generated numeric series."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, sqrt

from curbline.operators.joins import union_all


def generate_square_roots(spark: SparkSession, limit: int) -> DataFrame:
    """Generate the integers ``n`` from 1 to ``limit`` and their square roots, in parallel."""
    return spark.range(1, limit + 1).select("id", sqrt("id")).toDF("n", "root")


def sum_square_roots(spark: SparkSession, limits: Collection[int]) -> DataFrame:
    """Return the sum and last term of the square root series for each distinct positive limit."""
    return union_all(
        generate_square_roots(spark, limit).agg(
            F.max("n").alias("series_limit"),
            F.sum("root").alias("root_sum"),
            max_by("root", "n").alias("last_root"),
        )
        for limit in sorted(set(limits))
        if limit > 0
    )
