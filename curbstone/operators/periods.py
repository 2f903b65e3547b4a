"""Point-in-time and interval overlap joins against a table of validity periods.

Joining on the key alone would compare each row with every period of its key, which is quadratic
for a key that is hot on both sides. Instead, each key's timeline is split into cells (time buckets)
at every 32nd period start, and the cell becomes part of the join key. A row's cell is found through
a multi-level index of boundaries, with at most 32 comparisons per level. Most keys have a single
cell and no boundaries.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.times import time_literal
from curbstone.operators.lookup import Lookup
from curbstone.operators.running import following, rows_before, with_running_aggregates

START = "effective_from_ts"
END = "effective_to_ts"

_FAN_OUT = 32


def period_columns(start: Column, end: Column) -> dict[str, Column]:
    """Build the validity columns for a version effective from `start` to `end` (null if open)."""
    return {START: start, END: end, "is_current": end.isNull()}


def in_force_at(moment: Column) -> Column:
    """Check whether a period contains `moment` (start inclusive, end exclusive)."""
    return (F.col(START) <= moment) & (F.col(END).isNull() | (F.col(END) > moment))


def overlaps(start: Column, end: Column, now: Column) -> Column:
    """Check whether a period starts before `end` and ends (at `now` if open) at or after `start`."""
    ends_at_or_after_start = (F.col(END) >= start) | (
        F.col(END).isNull() & (now >= start)
    )
    return (F.col(START) < end) & ends_at_or_after_start


class Periods:
    """A table of validity periods by `key`, indexed for temporal joins."""

    def __init__(self, periods: DataFrame, key: str):
        self._key = key
        ranked, metrics = runtime.checkpoint_with_metrics(
            with_running_aggregates(
                periods.withColumn(
                    "_until", F.coalesce(END, time_literal(datetime.max))
                ),
                [key],
                [START, "_until"],
                {"_rank": rows_before(), "_next": following(START)},
            ),
            last_rank=F.zeroifnull(F.max("_rank")),
            overlaps=F.count_if(F.col("_until") > F.col("_next")),
        )
        self._has_overlaps = metrics["overlaps"] > 0
        self._levels, step = [], _FAN_OUT
        while step <= metrics["last_rank"]:
            self._levels.insert(0, _build_cell_boundaries(ranked, key, step))
            step *= _FAN_OUT
        self._cells = Lookup.computed(
            self._with_cells(ranked, key, _first_cell=START, _last_cell="_until")
            .withColumn("_cell", F.explode(F.sequence("_first_cell", "_last_cell")))
            .select(*periods.columns, "_first_cell", "_cell")
        )

    @classmethod
    def exclusive(
        cls, periods: DataFrame, key: str, precedence: str = "version"
    ) -> "Periods":
        """Split `periods` into non-overlapping intervals, keeping the highest `precedence` in each."""
        indexed = cls(periods, key)
        if not indexed._has_overlaps:
            return indexed
        value_cols = [name for name in periods.columns if name not in (key, START, END)]
        change_points = periods.select(key, F.explode(F.array(START, END)).alias("_at"))
        change_points = runtime.checkpoint(change_points.dropna().distinct())
        effective_versions = runtime.checkpoint(
            indexed.as_of(
                change_points, key, "_at", {name: name for name in value_cols}
            )
            .groupBy(key, F.col("_at").alias(START))
            .agg(
                F.max(F.struct(F.col(precedence).alias("_by"), *value_cols)).alias(
                    "_winner"
                )
            )
        )
        intervals = with_running_aggregates(
            effective_versions, [key], [START], {END: following(START)}
        )
        covered_intervals = intervals.select(key, START, END, "_winner.*").where(
            F.isnotnull("_by")
        )
        return cls(covered_intervals.drop("_by"), key)

    def as_of(
        self,
        facts: DataFrame,
        key: str,
        moment: str,
        columns: Mapping[str, str],
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join each fact to the period in effect for its `key` at its `moment` timestamp.

        `columns` maps the period columns to select to their output names. For `keys_from`, see
        `Lookup.join_to`.
        """
        output_cols = (F.col(name).alias(alias) for name, alias in columns.items())
        non_empty_periods = self._cells.where(in_force_at(F.col(START)))
        cells = non_empty_periods.select(
            F.col(self._key).alias(key), "_cell", START, END, *output_cols
        )

        def assign_cell(df: DataFrame) -> DataFrame:
            return self._with_cells(df, key, _cell=moment)

        return cells.join_to(
            assign_cell(facts),
            [key, "_cell"],
            condition=in_force_at(F.col(moment)),
            keys_from=None if keys_from is None else assign_cell(keys_from),
        ).drop("_cell", START, END)

    def overlapping(
        self, windows: DataFrame, start_col: str, end_col: str, now: datetime
    ) -> DataFrame:
        """Join each time window to every period with the same key that `overlaps` it."""
        window_cells = (
            # A window can match many periods, so repartition to stay parallel with few input files.
            self._with_cells(windows, self._key, _from=start_col, _to=end_col)
            .repartition(
                runtime.get_shuffle_partitions(windows.sparkSession), *windows.columns
            )
            .withColumn(
                "_cell", F.explode(F.sequence("_from", F.greatest("_from", "_to")))
            )
        )
        # A window and a period may share several cells. Match only the first to avoid duplicates.
        is_first_shared_cell = F.col("_cell") == F.greatest("_from", "_first_cell")
        join_condition = is_first_shared_cell & overlaps(
            F.col(start_col), F.col(end_col), time_literal(now)
        )
        pairs = self._cells.join_to(
            window_cells, [self._key, "_cell"], "inner", join_condition
        )
        return pairs.drop("_from", "_to", "_cell", "_first_cell")

    def _with_cells(self, df: DataFrame, key: str, **timestamp_cols: str) -> DataFrame:
        """Add the cell number of each timestamp column, using its keyword as the output name."""
        for cell_col, timestamp_col in timestamp_cols.items():
            timestamp = F.col(timestamp_col)
            within_bounds = (F.col("_cut") <= timestamp) & F.coalesce(
                timestamp < F.col("_next_cut"), F.lit(True)
            )
            df = df.withColumn(cell_col, F.lit(0).cast("bigint"))
            for level in self._levels:
                boundaries = level.select(
                    F.col("_cut_key").alias(key),
                    F.expr(f"_finer DIV {_FAN_OUT}").alias(cell_col),
                    "_finer",
                    "_cut",
                    "_next_cut",
                )
                df = boundaries.join_to(df, [key, cell_col], condition=within_bounds)
                df = df.withColumn(cell_col, F.zeroifnull("_finer")).drop(
                    *level.rows.columns
                )
        return df


def _build_cell_boundaries(ranked: DataFrame, key: str, step: int) -> Lookup:
    """Use every `step`-th start per key as a boundary, with its cell number and the next boundary.

    Cell 0 has no lower boundary.
    """
    boundaries = ranked.where(
        (F.col("_rank") > 0) & (F.col("_rank") % step == 0)
    ).select(
        F.col(key).alias("_cut_key"),
        F.expr(f"_rank DIV {step}").alias("_finer"),
        F.col(START).alias("_cut"),
    )
    next_boundaries = boundaries.selectExpr(
        "_cut_key", "_finer - 1 AS _finer", "_cut AS _next_cut"
    )
    return Lookup.computed(
        boundaries.join(next_boundaries, ["_cut_key", "_finer"], "left")
    )
