"""Date and time arithmetic for timezone-naive timestamps.

Trip timestamps have no time zone. Built-ins such as ``date_trunc`` and ``timestamp_diff`` interpret
them in the session time zone, which shifts them around DST transitions; these functions do not.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, isnull, lit, trunc, unix_micros

from curbline.functions.columns import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)


def midnight(day: Column | date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return trunc(day_of(timestamp), "month")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the month."""
    return midnight(month_of(timestamp))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return midnight(day_of(timestamp)) + hour(timestamp) * timedelta(hours=1)


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / 3600).cast("bigint")


def on_dates(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp's date is between ``start`` and ``end``, inclusive.

    Uses a range filter on the untransformed column to allow predicate pushdown.
    """
    timestamp = as_column(timestamp)
    return (timestamp >= midnight(start)) & (
        timestamp < midnight(end + timedelta(days=1))
    )


def in_year(timestamp: ColumnOrName, year: int) -> Column:
    """Check whether a timestamp falls in the given calendar year."""
    return on_dates(timestamp, date(year, 1, 1), date(year, 12, 31))


def in_months(timestamp: ColumnOrName, months: Collection[date | None]) -> Column:
    """Check whether a timestamp is in any of ``months`` (month start dates); None matches null.

    Consecutive months are merged into a single range filter, which allows predicate pushdown.
    """
    month_starts = {month for month in months if month}
    next_starts = {
        (month + timedelta(days=31)).replace(day=1) for month in month_starts
    }
    predicate = isnull(timestamp) if None in months else lit(False)
    for start, end in zip(
        sorted(month_starts - next_starts),
        sorted(next_starts - month_starts),
        strict=True,
    ):
        predicate |= on_dates(timestamp, start, end - timedelta(days=1))
    return predicate


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since the Unix epoch."""
    return seconds_between(midnight(_EPOCH), timestamp)


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return midnight(_EPOCH) + unix_micros(timestamp) * timedelta(microseconds=1)
