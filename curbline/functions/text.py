"""Strict parsing of raw strings.

Spark's casts are lenient: they accept ``'1d'`` as a double and ``'2020'`` as a timestamp.
Validating the format first rejects such values and avoids a costly failed cast on every empty field.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, when

from curbline.functions.columns import ColumnOrName

# Accepted formats for numbers and timestamps in source data.
PLAIN_INTEGER_PATTERN = "-?[0-9]+"
WHOLE_NUMBER_PATTERN = "[-+]?[0-9]+(?:[.]0*)?"
DECIMAL_NUMBER_PATTERN = "[-+]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][-+]?[0-9]+)?"
TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this avoids loading Unicode tables."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a raw string as the given SQL type. Return null if it is empty or invalid."""
    match dtype:
        case "string":
            return non_empty(text)
        case "int" | "bigint":
            integer_part = substring_index(text, ".", 1)
            return when(
                matches(text, WHOLE_NUMBER_PATTERN), integer_part.try_cast(dtype)
            )
        case "double":
            return when(matches(text, DECIMAL_NUMBER_PATTERN), text.try_cast(dtype))
        case "timestamp_ntz":
            return when(matches(text, TIMESTAMP_PATTERN), text.try_cast(dtype))
    raise ValueError(f"Cannot read text as {dtype}.")
