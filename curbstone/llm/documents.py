"""Shared column expressions for word splitting and document identity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BIGINT = 2**63 - 1


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split `text` on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in `text`, as split by `words`."""
    return F.size(words(text)).cast("bigint")


def nulls_last(column: ColumnOrName) -> Column:
    """Return a non-null bigint sort key for `column` that orders nulls last."""
    return F.coalesce(as_column(column).cast("bigint"), F.lit(_MAX_BIGINT))


def document_key() -> Column:
    """Build a compact key that identifies a document by ``doc_id`` and ``text`` and sorts by id.

    Operators compute their results on narrow rows and use this join key to attach them to the
    texts. It also works when ids are null or duplicated.
    """
    digest = F.xxhash64(F.isnull("doc_id"), "text")
    return F.struct(nulls_last("doc_id").alias("id"), digest.alias("digest"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
