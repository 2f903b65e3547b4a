"""Readers for UTF-8 CSV files with a header row and RFC 4180 quoting."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to NUL, and the parser drops a NUL character that follows a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_csv(spark: SparkSession, paths: str | Sequence[str], ddl: str) -> DataFrame:
    """Read CSV files with the schema `ddl`. Empty fields are read as null unless quoted.

    The job fails on a malformed record or a header that does not match the schema.
    """
    return _build_reader(spark, ddl).option("mode", "FAILFAST").csv(paths)


def read_csv_permissive(
    spark: SparkSession, paths: str | Sequence[str], ddl: str, multiline: bool = True
) -> DataFrame:
    """Like `read_csv`, but capture the raw text of malformed records in ``malformed_record``.

    Also adds a ``source_file`` column. A large file can be split across tasks only if `multiline`
    is False, which requires that no field contains a line break.
    """
    reader = _build_reader(spark, f"{ddl}, malformed_record string").option(
        "multiLine", multiline
    )
    df = reader.option("columnNameOfCorruptRecord", "malformed_record").csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def _build_reader(spark: SparkSession, ddl: str) -> DataFrameReader:
    # Use a random nullValue: with the default, Spark reads even quoted empty strings as null.
    return spark.read.schema(ddl).options(
        **CSV_OPTIONS, enforceSchema="false", nullValue=uuid.uuid4().hex
    )
