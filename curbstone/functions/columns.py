"""Small helpers for building expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column of that name, or the expression itself."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """The conjunction of `conditions`; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """The disjunction of `conditions`; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """The label of the first condition that is true, or null."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """An array with the labels of all conditions that are true, in the given order."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.array_compact(F.array(*labels))


def explode_variants(variants: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """A generator that turns each row into one row per variant, with the variants' columns."""
    structs = (
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """A generator that adds costly `columns` to each row.

    The optimizer copies a plain column's expression into every filter that uses it, and then
    evaluates it again for the output. It cannot see through a generator.
    """
    return explode_variants([columns])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is evaluated once however often `body` mentions it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    """The sum of an array of integers."""
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )
