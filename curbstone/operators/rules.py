"""Data quality rules. A single rule definition drives cleaning, pass rates, samples and quarantine.

Each report in this module evaluates all its rules in a single scan.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import (
    all_of,
    any_of,
    explode_variants,
    matching_labels,
)
from curbstone.operators.summaries import top_n_per_group


@dataclass(frozen=True)
class Rule(ABC):
    """A named row-level condition."""

    name: str

    @abstractmethod
    def operands(self) -> Sequence[str]:
        """Return the columns that the rule reads."""

    @abstractmethod
    def holds(self) -> Column:
        """Return true where the row passes; false or null otherwise."""

    @abstractmethod
    def undecidable(self) -> Column:
        """Return true where a missing operand prevents evaluating the rule; never null."""

    def fails(self) -> Column:
        """Return true where the row does not pass, for any reason; never null."""
        return ~self.holds().eqNullSafe(True)

    def is_broken(self) -> Column:
        """Return true where the rule can be evaluated and the row violates it."""
        return ~self.holds() & ~self.undecidable()


@dataclass(frozen=True)
class NotNull(Rule):
    """Requires all `columns` to be non-null."""

    columns: Sequence[str]

    def operands(self) -> Sequence[str]:
        return self.columns

    def holds(self) -> Column:
        return all_of(F.col(name).isNotNull() for name in self.columns)

    def undecidable(self) -> Column:
        return F.lit(False)


@dataclass(frozen=True)
class Precedes(Rule):
    """Requires the `earlier` timestamp to be strictly before the `later` timestamp."""

    earlier: str
    later: str

    def operands(self) -> Sequence[str]:
        return self.earlier, self.later

    def holds(self) -> Column:
        return F.col(self.earlier) < F.col(self.later)

    def undecidable(self) -> Column:
        return F.isnull(self.earlier) | F.isnull(self.later)


@dataclass(frozen=True)
class InRange(Rule):
    """Requires the numeric `column` to be between `low` and `high`, inclusive."""

    column: str
    low: float = float("-inf")
    high: float = float("inf")

    def operands(self) -> Sequence[str]:
        return (self.column,)

    def holds(self) -> Column:
        # Spark orders NaN above infinity, so it is outside every range.
        return F.col(self.column).between(self.low, self.high)

    def undecidable(self) -> Column:
        return F.isnull(self.column) | F.isnan(self.column)


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return true where a row passes every rule; false or null otherwise."""
    return all_of(rule.holds() for rule in rules)


def pass_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregates for ``total_rows`` and each rule's pass count, aliased by rule name."""
    rule_counts = [F.count_if(rule.holds()).alias(rule.name) for rule in rules]
    return [F.count("*").alias("total_rows"), *rule_counts]


def pass_rates(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return the pass count and pass rate per rule and group. Both are null for empty input."""
    total = F.col("total_rows")
    rule_metrics = explode_variants(
        {
            "rule": F.lit(rule.name),
            "total_rows": total,
            "pass_rows": F.when(total > 0, F.col(rule.name)),
            "pass_rate": F.try_divide(rule.name, total),
        }
        for rule in rules
    )
    return df.groupBy(*by).agg(*pass_counts(rules)).select(*by, rule_metrics)


def count_rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the rows that pass it, violate it or cannot be evaluated."""
    total = F.count("*")
    rule_counts = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            total.alias("total_rows"),
            F.count_if(rule.holds()).alias("pass_rows"),
            F.count_if(rule.is_broken()).alias("fail_rows"),
            F.count_if(rule.undecidable()).alias("unknown_rows"),
        )
        for rule in rules
    )
    return df.agg(F.array(*rule_counts).alias("verdicts")).select(F.inline("verdicts"))


def build_rule_funnel(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows each rule drops when applied in sequence and when applied on its own."""
    remaining_counts = [
        F.count_if(passes_all_rules(rules[:num_applied]))
        for num_applied in range(len(rules) + 1)
    ]
    steps = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(rule.name).alias("rule"),
            remaining_counts[position - 1].alias("rows_in"),
            (remaining_counts[position - 1] - remaining_counts[position]).alias(
                "rows_dropped"
            ),
            remaining_counts[position].alias("rows_out"),
            F.count_if(rule.fails()).alias("rows_failing"),
        )
        for position, rule in enumerate(rules, start=1)
    )
    return df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def sample_violations(
    df: DataFrame, rules: Sequence[Rule], sample_size: int
) -> DataFrame:
    """Return the first `sample_size` violations of each rule, with the rule name in ``test_name``.

    Rows are ordered by all columns so that the sample is deterministic.
    """
    conditions = {rule.name: rule.is_broken() for rule in rules}
    violations_df = df.where(any_of(conditions.values())).select(
        F.explode(matching_labels(conditions)).alias("test_name"), "*"
    )
    return top_n_per_group(violations_df, ["test_name"], df.columns, sample_size).drop(
        "position"
    )
