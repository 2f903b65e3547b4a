"""Date and time arithmetic that is independent of the session time zone.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``timestamp_diff`` convert them
through the session time zone, which shifts values that fall in a DST gap. These helpers avoid
that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, as_column

# Matches exactly yyyy-MM-dd HH:mm:ss in ASCII digits, excluding year 0000.
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

# SQL equivalent of `utc_now`, for definitions that are evaluated later.
UTC_NOW_SQL = "convert_timezone(current_timezone(), 'UTC', localtimestamp())"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return F.lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string, returning null if malformed or out of range."""
    text = as_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return _whole_units_between(start, end, "MICROSECOND")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from `start` to `end` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods from `start` to `end`."""
    return _whole_units_between(start, end, "DAY").cast("int")


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(datetime(1970, 1, 1)), moment)


def days_before(moment: ColumnOrName, days: int) -> Column:
    """Subtract `days` 24-hour periods from `moment` to get the start of a lookback window."""
    return as_column(moment) - F.make_dt_interval(F.lit(days))


def truncate_to_day(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(moment).cast("date")


def truncate_to_month(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(truncate_to_day(moment), "month")


def truncate_to_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def _whole_units_between(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )
