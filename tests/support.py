"""Helpers for building small tables and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstone import runtime
from curbstone.sources import tables
from curbstone.sources.run_store import Run

INPUT_TABLES = [
    table for table in vars(tables).values() if isinstance(table, tables.Table)
]

# Low thresholds make small tables exercise the large-scale code paths: no broadcasts, salted joins,
# chunked windows, chunked replay and multiple Arrow batches per Python task.
LOW_LIMITS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    runtime.GROUP_ROWS_KEY: "5",
    runtime.REPLAY_ROWS_KEY: "20",
}

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_after(table: str, times: int = 1) -> Iterator[None]:
    """Inject a failure after `times` writes to `table` and assert that the enclosed job fails."""
    original_write = Run.write
    write_counter = itertools.count(1)

    def write_then_fail(run: Run, name: str, *args, **kwargs) -> DataFrame:
        written_df = original_write(run, name, *args, **kwargs)
        if name == table and next(write_counter) == times:
            raise Stopped("stopped for the test")
        return written_df

    with patch.object(Run, "write", write_then_fail), pytest.raises(
        Exception, match="for the test"
    ):
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite `files` with null bytes so that any job reading them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def trip(**overrides) -> dict:
    """Build a raw trip record from defaults that pass every rule, then apply `overrides`."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": "2024-01-05 10:00:00",
        "tpep_dropoff_datetime": "2024-01-05 10:01:30",
        "trip_distance": 1.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 8.0,
        "total_amount": 10.0,
        "loaded_at": datetime(2024, 1, 6, 2),
        **overrides,
    }


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(folder: Path, **rows: list) -> str:
    """Write all input tables to `folder` as Parquet. Tables omitted from `rows` are empty."""
    for table in INPUT_TABLES:
        arrow_table = _to_arrow_table(table.ddl, rows.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run `sql` in DuckDB over the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.sql(sql)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect `result` as sorted tuples, selecting only `columns` if given."""
    selected_df = result.select(*columns) if columns else result
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for `sql`."""
    expected = run_sql(data_dir, sql)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall())


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between `a` and `b`, measured in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-12)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (0,) if value is None else (1, value)

    return tuple(map(value_sort_key, row))
