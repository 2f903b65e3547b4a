"""Joins of a large, possibly skewed table with a lookup table of unknown size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName, all_of

# Expected number of rows in the hot key sample for a key at the per-task row limit.
_SAMPLED_AT_LIMIT = 50
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows and
# is joined without salting.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its measured size in bytes.

    A table within the broadcast threshold is broadcast, which avoids shuffling the other side.
    Otherwise both sides are shuffled, with each hot key salted across as many tasks as it needs.
    """

    rows: DataFrame
    size: int

    @classmethod
    def computed(cls, df: DataFrame) -> "Lookup":
        """Checkpoint `df` and measure its size in one pass. Use when computing it needs a shuffle."""
        df, metrics = runtime.checkpoint_with_metrics(df, size=total_bytes(df))
        return cls(df, metrics["size"])

    @classmethod
    def stored(cls, df: DataFrame) -> "Lookup":
        """Measure the size of `df` in a separate scan. Use when it is cheap to read again."""
        return cls(df, df.agg(total_bytes(df)).first()[0])

    @property
    def is_empty(self) -> bool:
        """Whether there were no rows when the size was measured."""
        return self.size == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size <= runtime.get_broadcast_threshold(self.rows.sparkSession)

    def select(self, *columns: ColumnOrName) -> "Lookup":
        """Select or rename columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: ColumnOrName) -> "Lookup":
        """Filter rows, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "left",
        condition: Column | None = None,
        keys_from: DataFrame | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `facts` with this lookup using the join keys `on` and an optional extra `condition`.

        `how` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The result has the columns of
        `facts` in order, followed by the lookup's non-key columns. Hot key detection scans the join
        keys; if `facts` is expensive to compute, pass a cheaper table with a similar key
        distribution as `keys_from`.

        If the result will be filtered further, set `spread_by` to columns that vary within a hot
        key. The salt is then their hash, which allows predicate pushdown to the scan.
        """
        if self.fits_broadcast:
            return _join_lookup(facts, F.broadcast(self.rows), on, how, condition)

        hot_keys, fits_single_task, has_partition_skew = _detect_hot_keys(
            facts if keys_from is None else keys_from, on
        )
        lookup = self.rows
        if fits_single_task:
            lookup = Lookup.computed(facts.select(*on).distinct()).prefilter(lookup, on)
        if has_partition_skew and not spread_by:
            facts = facts.repartition(
                runtime.get_shuffle_partitions(facts.sparkSession)
            )
        # Unlike a row hash, the partition id distributes identical rows and reads no columns.
        # Unlike a random number, it gives each row the same salt when a task is retried.
        salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
        fact_salt = F.pmod(salt_source, "_salts")
        lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        facts = _with_salt(facts, hot_keys, on, fact_salt)
        # Force a sort-merge join so the planner cannot broadcast based on an underestimated size.
        lookup = _with_salt(lookup, hot_keys, on, lookup_salts).hint("merge")
        return _join_lookup(facts, lookup, [*on, "_salt"], how, condition).drop("_salt")

    def prefilter(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join `df` with this lookup if it can be broadcast; otherwise return `df` unchanged."""
        return self.join_to(df, on, "left_semi") if self.fits_broadcast else df


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating the in-memory size: 8 bytes per value plus variable-length data."""
    variable_bytes = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    )
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    return F.coalesce(F.sum(sum(variable_bytes, fixed_bytes)), F.lit(0))


def update_matched(
    target: DataFrame,
    source: Lookup,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return `target` as updated by ``MERGE ... WHEN MATCHED [AND condition] THEN UPDATE``.

    `source` must have at most one row per key. Assignments may reference columns from both sides.
    """
    flagged_source = source.select("*", F.lit(True).alias("_matched"))
    joined = flagged_source.join_to(target, on, "left", condition, keys_from)
    updates = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updates).select(*target.columns)


def _join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = all_of(
        F.col(key) == F.col(alias) for key, alias in aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return facts.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _detect_hot_keys(
    facts: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, bool, bool]:
    """Sample `facts` to find keys too large for one task, with their salt counts (``_salts``).

    Also return whether all rows fit in one task and whether a hot key spans too few partitions.
    """
    spark = facts.sparkSession
    max_group_rows = runtime.get_max_group_rows(spark)
    sample_threshold = min(max_group_rows, _SAMPLED_AT_LIMIT)
    keys = [F.col(key).alias(f"_hot_{key}") for key in on]
    counts, observation = runtime.observe(
        facts.sample(sample_threshold / max_group_rows, seed=0)
        .select(
            *on, F.expr("shiftleft(1L, spark_partition_id() % 64)").alias("_origin")
        )
        .groupBy(*keys)
        .agg(F.count("*").alias("count"), F.bit_or("_origin").alias("origins")),
        size=F.zeroifnull(F.sum("count")),
        origins=F.bit_count(F.bit_or("origins")),
        fewest=F.min(
            F.when(F.col("count") > 4 * sample_threshold, F.bit_count("origins"))
        ),
    )
    top_keys = (
        counts.where(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = F.least(
        F.ceil(F.col("count") / sample_threshold),
        F.lit(4 * runtime.get_shuffle_partitions(spark)),
    )
    hot_keys = runtime.checkpoint(
        top_keys.withColumn("_salts", num_salts).drop("count", "origins")
    )
    sample_size, num_partitions, min_key_partitions = (
        observation.get[name] for name in ("size", "origins", "fewest")
    )
    return (
        hot_keys,
        sample_size <= sample_threshold,
        min_key_partitions is not None and 4 * min_key_partitions <= num_partitions,
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    join_condition = all_of(F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in on)
    return (
        df.join(F.broadcast(hot_keys), join_condition, "left")
        .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
        .select(*df.columns, salt.alias("_salt"))
    )
