"""Casting of source columns to their declared types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from curbstone.functions.times import parse_timestamp


def cast_column(source: StructField, target: DataType, strict: bool = False) -> Column:
    """Cast `source` to the `target` type. Invalid values become null, or fail the job if `strict`.

    Timestamp strings must match the source format exactly, and time-zone-aware timestamps are
    converted to ``timestamp_ntz`` in UTC. Numbers with a fractional part are invalid as integers.
    """
    value = F.col(source.name)
    match source.dataType, target:
        case source_type, _ if source_type == target:
            return value
        case StringType(), TimestampNTZType():
            converted = parse_timestamp(value)
        case TimestampType(), TimestampNTZType():
            epoch = F.lit("1970-01-01").cast(target)
            converted = epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(value)
        case FractionalType(), IntegralType():
            converted = F.when(value % 1 == 0, value.try_cast(target))
        case _:
            converted = value.try_cast(target)
    if not strict:
        return converted
    message = F.concat(F.lit(f"{source.name} is no {target.simpleString()}: "), value)
    return F.coalesce(converted, F.when(value.isNotNull(), F.raise_error(message)))
