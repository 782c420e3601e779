"""Trip keys, payment types and for-hire base codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, trim, when

from curbline.functions.columns import ColumnOrName, as_column
from curbline.functions.text import ascii_upper, matches, non_empty

# Labels for the taximeter payment type codes, and the fallback label for unmapped codes.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT = "EMPTY"
CARD_PAYMENT = 1


def payment_description(code: ColumnOrName) -> Column:
    """Map a payment type code to its label. The result is never null."""
    code = as_column(code)
    label_exprs = [
        when(code == known_code, label) for known_code, label in PAYMENT_TYPES.items()
    ]
    return coalesce(*label_exprs, lit(OTHER_PAYMENT))


def trip_key(pickup_time: ColumnOrName, operator_id: ColumnOrName) -> Column:
    """Build a non-null composite key from pickup time and vendor or base: ``2019-01-31 08:15:00|2``.

    Distinct pairs never collide, and null and empty operator IDs produce different keys. Unlike a
    hash, the key is human-readable, sorts chronologically and compresses well.
    """
    pickup_str = coalesce(as_column(pickup_time).cast("string"), lit(""))
    return concat_ws("|", pickup_str, as_column(operator_id).cast("string"))


def clean_base(code: ColumnOrName) -> Column:
    """Trim a base code and uppercase its ASCII letters. Return null if the result is empty."""
    return non_empty(ascii_upper(trim(code)))


def licensed_base(code: ColumnOrName) -> Column:
    """Return a cleaned code if it has the licensed base format ('B' then digits), else null."""
    code = as_column(code)
    return when(matches(code, "B[0-9]+"), code)
