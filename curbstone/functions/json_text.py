"""Strict parsing and compact serialization of JSON objects in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, as_column

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(**columns: ColumnOrName) -> Column:
    """Serialize `columns` as a compact JSON object, preserving order and omitting nulls."""
    fields = (as_column(value).alias(name) for name, value in columns.items())
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def parse_json_fields(text: ColumnOrName, schema: str) -> Column:
    """Parse the top-level JSON fields in `schema` (``"name type, ..."``) into a struct.

    Returns null unless `text` is exactly one valid JSON object. Fields with a type mismatch are
    null; declare string fields as ``variant`` and extract them with `json_string`.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the input
    # in an array and check that the second element is our sentinel. The sentinel holds the input's
    # own hash, so the input cannot forge it.
    digest = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, _seal string>>", _STANDARD_JSON
    )
    return F.when(
        (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == digest), F.get(parsed, 0)
    )


def json_string(variant: Column) -> Column:
    """Extract a JSON string from `variant`, returning null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
