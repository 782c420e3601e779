"""Declarative column checks. Null values fail only ``NotNull``."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    to_json,
    when,
)

from curbline.operators.joins import broadcast_if_small
from curbline.storage import materialize

PASS, WARN, ERROR = "pass", "warn", "error"

_TOTAL_ROWS_CHECK_NO = -1


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a single-column validation rule with a severity level."""

    column: str
    severity: str = field(default=WARN, kw_only=True)

    name: ClassVar[str]

    @abstractmethod
    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that flags potential violations."""

    def failures(self, n_records: Column) -> Column:
        """Return the failure count for a value shared by ``n_records`` flagged rows."""
        return n_records

    def convict(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that flags confirmed violations."""
        return self.mark(df, flag_col)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return self.convict(df, "_broken").filter("_broken").drop("_broken")


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls. Each row with a null counts as one failure."""

    name = "not_null"

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, isnull(self.column))


@dataclass(frozen=True)
class Unique(Check):
    """Check that values are unique. Each duplicated value counts as one failure."""

    name = "unique"

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, isnotnull(self.column))

    def failures(self, n_records: Column) -> Column:
        return (n_records > 1).cast("int")

    def convict(self, df: DataFrame, flag_col: str) -> DataFrame:
        # Adaptive query execution can only split a skewed join key once the counts are materialized.
        duplicate_keys = materialize(
            find_duplicate_keys(df, [self.column]).select(self.column).toDF(flag_col)
        )
        joined = df.join(duplicate_keys, col(self.column) == col(flag_col), "left")
        return joined.withColumn(flag_col, isnotnull(flag_col))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value is in ``values``. Each distinct invalid value counts as one failure."""

    values: tuple

    name = "accepted_values"

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, ~col(self.column).isin(*self.values))

    def failures(self, n_records: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against ``parent_keys``, a single-column DataFrame.

    Each orphan row counts as one failure.
    """

    parent_keys: DataFrame

    name = "relationships"

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        parent_df = broadcast_if_small(self.parent_keys.toDF("_parent").distinct())
        return (
            df.join(parent_df, col(self.column) == col("_parent"), "left")
            .withColumn(flag_col, isnotnull(self.column) & isnull("_parent"))
            .drop("_parent")
        )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row counts in ``n_records``."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing row as JSON, once per failed check. All checks run in a single pass."""
    row_json = to_json(struct(*df.columns)).alias("failing_row")
    violations = []
    for index, check in enumerate(checks):
        df = check.convict(df, f"_broken_{index}")
        violation = struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("test_name"),
            col(check.column).cast("string").alias("failing_value"),
        )
        violations.append(when(col(f"_broken_{index}"), violation))
    return df.select(inline(array_compact(array(*violations))), row_json)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row per check with ``failures``, ``status`` and ``rows_checked``.

    All checks run in a single pass, which avoids recomputing ``df`` when it is a view.
    """
    check_no = col("check_no")
    n_records = col("n_records")

    def sum_for_check(index: int, value: Column) -> Column:
        return coalesce(F.sum(when(check_no == index, value)), lit(0))

    results = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("test_name"),
            lit(check.severity).alias("severity"),
            sum_for_check(index, check.failures(n_records)).alias("failures"),
        )
        for index, check in enumerate(checks)
    ]
    return (
        _count_flagged_values(df, checks)
        .agg(
            array(*results).alias("grades"),
            sum_for_check(_TOTAL_ROWS_CHECK_NO, n_records).alias("rows_checked"),
        )
        .select(inline("grades"), "rows_checked")
        .withColumn(
            "status", when(col("failures") == 0, PASS).otherwise(col("severity"))
        )
    )


def _count_flagged_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count flagged rows as ``n_records`` per ``check_no`` and ``value``.

    The total row count is reported under the sentinel ``_TOTAL_ROWS_CHECK_NO``.
    """
    entries = [lit(_TOTAL_ROWS_CHECK_NO), lit("")]
    for index, check in enumerate(checks):
        df = check.mark(df, f"_suspect_{index}")
        is_flagged = col(f"_suspect_{index}")
        entries += [
            when(is_flagged, index),
            when(is_flagged, col(check.column).cast("string")),
        ]
    return (
        df.select(stack(lit(len(checks) + 1), *entries).alias("check_no", "value"))
        .filter(isnotnull("check_no"))
        .groupBy("check_no", "value")
        .agg(count("*").alias("n_records"))
    )
