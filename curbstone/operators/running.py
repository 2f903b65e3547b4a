"""Skew-resistant ordered window functions.

A plain ``Window.partitionBy(key)`` sorts a hot key in a single task. This module uses a bounded
sample to split such keys into blocks of consecutive rows. Each block is evaluated independently
and then corrected with one summary row from each of the key's other blocks. Block boundaries only
affect load balancing, never the result, and without hot keys the plan is an ordinary window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName, all_of, as_column

_MAX_BOUNDARIES = 4096
_SAMPLES_PER_BLOCK = 16
# Boundaries are embedded in the plan as one JSON literal, which must keep microsecond precision.
_BOUNDARY_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True, eq=False)
class _NearestNonNull:
    """The nearest non-null value before or after the current row."""

    value: Column
    later: bool

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.expr(f"{'lead' if self.later else 'lag'}(`{name}`) IGNORE NULLS").over(
            window
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        agg_func = F.min_by if self.later else F.max_by
        return agg_func(name, F.when(F.col(name).isNotNull(), sort_key))

    def merge(self, block_result: Column, carryover: Column) -> Column:
        return F.coalesce(block_result, carryover)


@dataclass(frozen=True, eq=False)
class _RunningSum:
    """The sum of the values before or after the current row."""

    value: Column
    later: bool

    def over(self, name: str, window: WindowSpec) -> Column:
        def sum_up_to(frame_end: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return F.coalesce(F.sum(name).over(frame), F.lit(0))

        return (
            sum_up_to(Window.unboundedFollowing) - sum_up_to(0)
            if self.later
            else sum_up_to(-1)
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        return F.sum(name)

    def merge(self, block_result: Column, carryover: Column) -> Column:
        return block_result + F.coalesce(carryover, F.lit(0))


RunningAggregate = _NearestNonNull | _RunningSum


def previous(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null `value` among the key's preceding rows."""
    return _NearestNonNull(as_column(value), later=False)


def following(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null `value` among the key's following rows."""
    return _NearestNonNull(as_column(value), later=True)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the sum of `value` over the key's preceding rows, or 0 if there are none."""
    return _RunningSum(as_column(value), later=False)


def sum_after(value: ColumnOrName) -> RunningAggregate:
    """Return the sum of `value` over the key's following rows, or 0 if there are none."""
    return _RunningSum(as_column(value), later=True)


def rows_before() -> RunningAggregate:
    """Return the zero-based row number within the key."""
    return sum_before(F.lit(1))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key, sorted ascending by `order_by`. Steps may use earlier steps.

    `order_by` must be unique within a key, so aggregate ties first. `df` is read more than once;
    checkpoint it if it is expensive to compute.
    """
    split_exprs = _split_hot_keys(df, keys, order_by)
    if split_exprs is None:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        for step in steps:
            df = _apply_window(_with_inputs(df, step), step, window)
        return df

    is_hot_key, block_id = split_exprs
    block_keys = [*keys, "_block"]
    window = Window.partitionBy(*block_keys).orderBy(*order_by)
    # Without the repartition, input already hash-partitioned by key would keep each key in one task.
    df = df.withColumn("_block", block_id).repartition(*block_keys)
    for step in steps:
        inputs_df = _with_inputs(df, step)
        carryover_df = _compute_block_carryover(
            inputs_df.where(is_hot_key), keys, order_by, step
        )
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in block_keys
        )
        merged_cols = {
            name: aggregate.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, aggregate in step.items()
        }
        df = (
            _apply_window(inputs_df, step, window)
            .join(F.broadcast(carryover_df), join_condition, "left")
            .withColumns(merged_cols)
            .drop(*carryover_df.columns)
        )
    return df.drop("_block")


def _with_inputs(df: DataFrame, step: Mapping[str, RunningAggregate]) -> DataFrame:
    return df.withColumns({name: aggregate.value for name, aggregate in step.items()})


def _apply_window(
    df: DataFrame, step: Mapping[str, RunningAggregate], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: aggregate.over(name, window) for name, aggregate in step.items()}
    )


def _compute_block_carryover(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute each block's carryover from its key's other blocks: at most two rows per boundary."""
    sort_key = F.struct(*order_by)
    summaries_df = df.groupBy(*keys, "_block").agg(
        *(
            aggregate.summary(name, sort_key).alias(name)
            for name, aggregate in step.items()
        )
    )
    carryover_df = _apply_window(
        summaries_df, step, Window.partitionBy(*keys).orderBy("_block")
    )
    return carryover_df.toDF(*(f"_carried_{name}" for name in carryover_df.columns))


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column] | None:
    """Return expressions for a row's hot-key flag and block ID, or None if there are no hot keys."""
    block_size = runtime.get_max_group_rows(df.sparkSession)
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_size)
    key_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(key_hash.alias("_key"), *order_by)
    sample_df = (
        df.select(sort_key.alias("place"))
        .where(F.pmod(F.xxhash64("place"), block_size // samples_per_block) == 0)
        .orderBy(F.hash("place"))
        .limit(_MAX_BOUNDARIES * samples_per_block)
    )
    rank = F.row_number().over(Window.partitionBy("place._key").orderBy("place"))
    hot_key_hashes, boundaries_json, num_boundaries = (
        sample_df.withColumn("rank", rank)
        .where(F.col("rank") % samples_per_block == 0)
        .agg(
            F.collect_set("place._key"),
            F.to_json(F.sort_array(F.collect_list("place")), _BOUNDARY_FORMAT_OPTIONS),
            F.count("*"),
        )
        .first()
    )
    if not num_boundaries:
        return None

    boundaries = F.from_json(
        F.lit(boundaries_json),
        ArrayType(sample_df.schema["place"].dataType),
        _BOUNDARY_FORMAT_OPTIONS,
    )

    def bisect(index: Column, stride: Column) -> Column:
        reached_boundary = F.try_element_at(boundaries, index + stride) <= sort_key
        return F.when(reached_boundary, index + stride).otherwise(index)

    strides = F.lit([2**bit for bit in reversed(range(num_boundaries.bit_length()))])
    is_hot_key = key_hash.isin(hot_key_hashes)
    return is_hot_key, F.when(
        is_hot_key, F.aggregate(strides, F.lit(0), bisect)
    ).otherwise(0)
