"""Comparison and normalization of names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, as_column


def blank_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string, for attributes where the two are equivalent."""
    return F.coalesce(text, F.lit(""))


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and collapse and trim whitespace."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC")

    return F.trim(F.regexp_replace(F.lower(normalize_nfc(name)), r"\s+", " "))


def remove_substring(
    text: ColumnOrName, position: Column, length: Column | int = 1
) -> Column:
    """Remove `length` characters from `text`, starting at the 1-based `position`."""
    return F.overlay(as_column(text), F.lit(""), position, length)
