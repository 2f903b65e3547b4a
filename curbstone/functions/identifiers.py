"""ID and version number generation for new rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, as_column


def stable_uuid(*cols: ColumnOrName) -> Column:
    """Generate a deterministic, name-based (version 3) UUID from `cols`.

    Unlike a random UUID, it is stable across task retries and job reruns.
    """
    name = F.to_json(F.array(*(as_column(col).cast("string") for col in cols)))
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def next_version(previous: ColumnOrName) -> Column:
    """Increment the version number, starting at 1 if `previous` is null."""
    return F.coalesce(previous, F.lit(0)) + 1
