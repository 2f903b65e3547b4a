"""Helpers for running vectorized Python over Arrow batches in slices of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from curbstone.functions.columns import ColumnOrName
from curbstone.llm.documents import empty_if_null

# Working memory scales with slice size, so this bounds it regardless of Spark's batch size.
_SLICE_BYTES = 4 * 2**20


def apply_text_udf(
    text: ColumnOrName, func: Callable[[pa.Array], Sequence[Any]], return_type: str
) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF, treating nulls as empty strings."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[span] for span in _slice_by_size(byte_lengths(texts), _SLICE_BYTES)
        )
        return pa.concat_arrays([pa.array(func(chunk), arrow_type) for chunk in chunks])

    return F.arrow_udf(process_texts, spark_type)(empty_if_null(text))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[Any]],
    schema: str,
    row_bytes: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Map slices of `df` to output columns with `func`, sizing the slices with `row_bytes`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in _slice_by_size(row_bytes(batch), _SLICE_BYTES):
                yield pa.record_batch(list(func(batch[span])), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def bounds(lengths: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - bounds(lengths)[run_ids]


def _slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices that exceed `limit` by at most their last row's size."""
    starts = np.flatnonzero(np.diff(bounds(sizes)[:-1] // limit)) + 1
    return [slice(*span) for span in pairwise([0, *starts.tolist(), len(sizes)])]
