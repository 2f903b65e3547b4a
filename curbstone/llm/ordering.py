"""Distributed prefix sums over a global sort order, without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName, all_of


def with_stable_row_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique row id and materialize the result so that task retries cannot change it."""
    return runtime.materialize(
        df.withColumn(output_col, F.monotonically_increasing_id()), "zstd"
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` within each `by` group.

    Rows are range-partitioned, so groups of any size are distributed evenly. Each partition
    computes a local prefix sum and adds the group's total from preceding partitions. Only a
    partition's first group can start in an earlier one, so the broadcast has at most one row per
    shuffle partition. `df` is scanned twice.
    """
    # Range boundaries are sampled. Checkpoint so that all consumers see the same partitioning.
    partitioned_df = runtime.checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_keys = ["_range", *by]
    frame = Window.unboundedPreceding, -1
    offset = F.sum("_total").over(
        Window.partitionBy(*by).orderBy("_range").rowsBetween(*frame)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *(F.col(key).alias(f"_of_{key}") for key in group_keys),
            offset.alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in group_keys
    )
    local_sum = F.sum(value).over(
        Window.partitionBy(*group_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    return partitioned_df.join(F.broadcast(offsets_df), join_condition, "left").select(
        *df.columns,
        (F.zeroifnull(local_sum) + F.zeroifnull("_carried")).alias(output_col),
    )
