"""Conform monthly Parquet files with drifting column names, order and types to a target schema."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from curbline.functions.columns import quoted
from curbline.functions.times import to_utc_timestamp_ntz
from curbline.operators.joins import union_all
from curbline.schemas import Schema
from curbline.session import run_concurrently
from curbline.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

ABSENT = "absent"


def detect_schema_drift(df: DataFrame, schema: Schema) -> dict[str, str]:
    """Map each mismatched column in ``schema`` to its actual type, or ``ABSENT`` if missing."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    actual_types = {name: source_types.get(name.lower(), ABSENT) for name in schema}
    return {
        name: dtype for name, dtype in actual_types.items() if dtype != schema[name]
    }


def _cast_losslessly(name: str, source_type: str, target_type: str) -> Column:
    source_col = col(quoted(name))
    if source_type in (ABSENT, "void"):
        return lit(None).cast(target_type)
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return to_utc_timestamp_ntz(source_col)
    cast_col = source_col.try_cast(target_type)
    if source_type in (target_type, "string"):
        return cast_col
    return when(cast_col.try_cast(source_type) == source_col, cast_col)


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns in ``schema``, matching names case-insensitively.

    Missing columns and values that cannot be cast losslessly become null.
    """
    drift = detect_schema_drift(df, schema)
    cols = (
        _cast_losslessly(name, drift.get(name, dtype), dtype)
        for name, dtype in schema.items()
    )
    return df.select(*cols).toDF(*schema)


def load_conformed(
    warehouse: Warehouse,
    table_name: str,
    paths_by_month: Mapping[date, str],
    schema: Schema,
) -> DataFrame:
    """Overwrite a table with each month's conformed rows, logging any schema drift.

    Populates ``file_month`` if it is in the schema. A failed load leaves the existing table intact.
    """
    spark = warehouse.spark
    source_dfs = run_concurrently(
        spark, *(partial(spark.read.parquet, path) for path in paths_by_month.values())
    )
    conformed_dfs = [conform(spark.range(0).select(), schema)]
    for month, source_df in zip(paths_by_month, source_dfs, strict=True):
        source_df = source_df.withColumn("file_month", lit(month))
        if drift := detect_schema_drift(source_df, schema):
            log.warning("The delivery of %s differs in %s.", f"{month:%Y-%m}", drift)
        conformed_dfs.append(conform(source_df, schema))
    return warehouse.replace_table(table_name, union_all(conformed_dfs))
