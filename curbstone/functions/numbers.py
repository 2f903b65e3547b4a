"""Monetary aggregations and ratio comparisons that avoid floating-point rounding errors."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that `value` is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to cents for aggregation.

    Doubles sum integers exactly, so totals do not drift with row count or order. This is several
    times faster than casting each amount to a decimal.
    """
    return as_column(amount) * 100


def sum_cents(amount: ColumnOrName) -> Column:
    """Sum a monetary column and return the total in cents."""
    return F.sum(to_cents(amount))


def cents_to_money(cents: ColumnOrName) -> Column:
    """Round to whole cents and convert to a monetary amount."""
    return F.round(cents) / 100


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a monetary column and round the total to the nearest cent."""
    return cents_to_money(sum_cents(amount))


def to_decimal_count(count: ColumnOrName) -> Column:
    """Cast a row count to decimal to avoid overflow and rounding when multiplying counts."""
    return as_column(count).cast("decimal(19,0)")


def as_fraction(number: float) -> Fraction:
    """Convert a decimal threshold to an exact fraction, e.g. 0.95 to 19/20."""
    return Fraction(str(number))


def ratio_at_least(
    count: ColumnOrName, total: ColumnOrName, threshold: float
) -> Column:
    """Check ``count / total >= threshold`` using exact arithmetic."""
    ratio = as_fraction(threshold)
    return (
        to_decimal_count(count) * ratio.denominator
        >= to_decimal_count(total) * ratio.numerator
    )
