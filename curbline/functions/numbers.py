"""Column expressions for monetary amounts, distances and numeric codes."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from curbline.functions.columns import ColumnOrName, as_column, quoted

AMOUNT_TYPE = "decimal(38,9)"

# Below this dollar limit, nine trillion amounts can be summed as cents without 64-bit overflow.
_FAST_PATH_AMOUNT_LIMIT = 10_000
# One digit less precision than AMOUNT_TYPE, or Spark would reduce the scale to fit the carry.
_ADDEND_TYPE = "decimal(37,9)"


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite."""
    return F.abs(col) < math.inf


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    col = as_column(col)
    return when(is_finite(col), col)


def to_amount(col: ColumnOrName) -> Column:
    """Cast a number or numeric string to a decimal with scale 9, or null if the cast fails."""
    return as_column(col).try_cast(AMOUNT_TYPE)


def to_integer(col: ColumnOrName) -> Column:
    """Cast a code of any type to bigint, rounding half away from zero; null if non-numeric."""
    return F.round(to_amount(col)).try_cast("bigint")


def exact_difference(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``, preserving all nine decimal places."""
    return left.cast(_ADDEND_TYPE) - right.cast(_ADDEND_TYPE)


def _is_whole_cents(name: str) -> str:
    col = quoted(name)
    return (
        f"(rint({col} * 100) / 100 = {col} AND abs({col}) < {_FAST_PATH_AMOUNT_LIMIT})"
    )


def whole_cents(name: str) -> Column:
    """Convert dollars to integer cents; null for fractional cents or unusually large amounts."""
    return expr(
        f"if({_is_whole_cents(name)}, bigint(rint({quoted(name)} * 100)), NULL)"
    )


def add_cents(cents: Column, amount: Column) -> Column:
    """Add integer cents to a decimal amount. Return null only if both are null."""
    left = (cents * Decimal("0.01")).cast(_ADDEND_TYPE)
    right = amount.cast(_ADDEND_TYPE)
    return coalesce(left + right, left, right)


def exact_sum(name: str) -> Column:
    """Sum a double column exactly, rounding each finite value to nine decimal places.

    Equivalent to ``sum(to_amount(name))`` but faster: nearly all amounts are whole cents and are
    summed as integers. The SQL-only ``FILTER`` clause excludes them from the wide decimal sum.
    """
    amount_sql = f"try_cast({quoted(name)} AS {AMOUNT_TYPE})"
    fallback_sum = expr(f"sum({amount_sql}) FILTER (WHERE NOT {_is_whole_cents(name)})")
    return add_cents(F.sum(whole_cents(name)), fallback_sum)
