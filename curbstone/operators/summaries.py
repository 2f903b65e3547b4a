"""Per-group statistics, computed without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName, explode_variants
from curbstone.functions.numbers import is_finite, ratio_at_least
from curbstone.operators.running import sum_after, sum_before, with_running_aggregates


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce `df` to the shuffle partition count or default parallelism, whichever is larger.

    Each task sends its sketch to a single merge task, and a large scan can have very many tasks.
    Coalescing limits the number of sketches without a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    return df.coalesce(max(runtime.get_shuffle_partitions(spark), parallelism))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based ``position``.

    Spark optimizes this filter into a window group limit that runs before the shuffle, so each
    task sends at most `n` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def weighted_sums(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Sum `columns` per group, optionally weighted by `weight_col`, keeping their names."""
    weight = F.col(weight_col) if weight_col else 1
    return df.groupBy(*keys).agg(
        *(F.sum(F.col(name) * weight).alias(name) for name in columns)
    )


def median_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column | int = 1,
    **sums: Column
) -> DataFrame:
    """Compute each group's ``count``, exact ``median`` and ``maximum`` of `value`, and `sums`.

    `value` must be non-null and is weighted by `weight`; `sums` must be additive aggregates. Rows
    are first aggregated into a histogram. A value contributes to the median if its count is at
    least the absolute difference between the total counts below and above it.
    """
    aggregates = {"count": F.sum(F.lit(weight)), **sums}
    histogram = df.groupBy(*keys, value.alias("_value")).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    running_counts = {"_below": sum_before("count"), "_above": sum_after("count")}
    cumulative = with_running_aggregates(
        runtime.checkpoint(histogram), keys, ["_value"], running_counts
    )
    middle_value = F.when(
        F.abs(F.col("_below") - F.col("_above")) <= F.col("count"), F.col("_value")
    )
    return cumulative.groupBy(*keys).agg(
        ((F.min(middle_value) + F.max(middle_value)) / 2).alias("median"),
        F.max("_value").alias("maximum"),
        *(F.sum(name).alias(name) for name in ("count", *sums)),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Count the combinations of `columns` with a relative frequency of at least `min_support`.

    The first pass builds a Misra-Gries sketch of ``2 / min_support`` candidates, with no false
    negatives. The second counts the candidates exactly. Rare combinations are never shuffled.
    """
    items = df.select(F.struct(*columns).alias("item"))
    sketch = coalesce_for_sketching(items).freqItems(["item"], min_support / 2)
    candidates = sketch.select(F.explode("item_freqItems").alias("candidate"))
    counts = (
        items.join(F.broadcast(candidates), F.col("item") == F.col("candidate"), "left")
        .groupBy("candidate")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
    )
    is_frequent = F.col("candidate").isNotNull() & ratio_at_least(
        "count", "total", min_support
    )
    return counts.where(is_frequent).select("candidate.*", "count")


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its missing, negative, zero and distinct counts, min and max.

    Null, NaN and infinite values count as missing. The table is scanned once.
    """
    dtypes = dict(df.dtypes)

    def unpivot_column(name: str) -> dict[str, Column]:
        finite_value = F.when(is_finite(name), F.col(name))
        # Large integers lose precision as doubles, so also group by the exact integer value.
        integer_value = (
            F.lit(None) if dtypes[name] in ("float", "double") else finite_value
        )
        return {
            "column_name": F.lit(name),
            "value": finite_value.cast("double"),
            "whole": integer_value.cast("bigint"),
        }

    grouped = df.select(explode_variants(map(unpivot_column, columns))).groupBy(
        "column_name", "value", "whole"
    )
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value = F.col("value")
    return (
        grouped.count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            count_rows_where(value.isNull()).alias("missing_rows"),
            count_rows_where(value < 0).alias("negative_rows"),
            count_rows_where(value == 0).alias("zero_rows"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
