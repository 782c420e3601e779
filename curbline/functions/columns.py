"""Helpers for column names and references."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str

_WORD_BOUNDARY = re.compile("(?<=[a-z0-9])(?=[A-Z])")


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def snake_case(name: str) -> str:
    """Convert a column name to snake case, e.g. ``VendorID`` to ``vendor_id``."""
    return "_".join(_WORD_BOUNDARY.split(name)).lower()


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression, such as JSON parsing, so it is evaluated once per row.

    Spark inlines ordinary expressions into every filter that references them, but not generators.
    """
    return explode(array(expr))
