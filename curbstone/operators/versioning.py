"""Shared change detection and version numbering for type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import any_of
from curbstone.functions.text import blank_if_null
from curbstone.operators.running import (
    following,
    previous,
    sum_before,
    with_running_aggregates,
)


@dataclass(frozen=True)
class Dimension:
    """The key and attribute columns of an SCD2 table.

    A change in any attribute creates a new version. `required` attributes must not be null;
    `optional` attributes are strings for which null and '' are equivalent. `entity` identifies
    the dimension in the audit log.
    """

    entity: str
    key: str
    surrogate_key: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """All tracked columns."""
        return self.required + self.optional

    def content(self) -> Column:
        """Return a row's attributes as a struct."""
        return F.struct(*self.attributes)

    def comparable(self, content: Column | None = None) -> Column:
        """Return the attributes of the row, or of `content`, as a struct normalized for comparison."""
        get_field = F.col if content is None else content.getField
        return F.struct(
            *(get_field(name).alias(name) for name in self.required),
            *(blank_if_null(get_field(name)).alias(name) for name in self.optional),
        )

    def incomplete(self) -> Column:
        """Return whether a row's key or any of its required attributes is null."""
        return any_of(F.isnull(name) for name in (self.key, *self.required))


def current_rows(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the key, attributes and version of every row flagged as current."""
    return history.where("is_current").select(
        dimension.key, *dimension.attributes, "version"
    )


def track_changes(
    df: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str],
    stored_version: Column | None = None,
    equals_stored: Column | None = None,
    change_override: Column | None = None,
) -> DataFrame:
    """Detect changes and assign versions per key, as if the rows were applied sequentially.

    `order_by` must start with the timestamp column. For existing keys, `stored_version` is the
    current version number and `equals_stored` indicates whether a row matches its attributes.
    Where `change_override` is true, a row always creates a version; where false, it is a no-op.
    The following columns are added:

    - ``opens``: whether the row creates a new version;
    - ``version``: the key's current version after the row is applied;
    - ``replaced``: the content of the last preceding row that created a version, if any;
    - ``ends_at``: the timestamp of the next row that creates a version, if any.
    """
    attributes = dimension.comparable()
    if stored_version is None:
        stored_version = F.lit(0)
        equals_stored = F.lit(False)
    is_new_version = ~F.coalesce(
        attributes == F.col("_last_seen"), equals_stored, F.lit(False)
    )
    if change_override is not None:
        is_new_version = F.coalesce(change_override, is_new_version)
        attributes = F.when(F.coalesce(change_override, F.lit(True)), attributes)
    tracked = with_running_aggregates(
        df,
        [dimension.key],
        order_by,
        {"_last_seen": previous(attributes)},
        {
            "_opened": sum_before(is_new_version.cast("int")),
            "replaced": previous(F.when(is_new_version, dimension.content())),
            "ends_at": following(F.when(is_new_version, F.col(order_by[0]))),
        },
    )
    version = (
        F.coalesce(stored_version, F.lit(0))
        + F.col("_opened")
        + is_new_version.cast("int")
    )
    versioned = tracked.withColumns(
        {"opens": is_new_version, "version": version.cast("int")}
    )
    return versioned.drop("_last_seen", "_opened")
