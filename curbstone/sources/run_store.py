"""Versioned job output, where each run writes to new Parquet directories.

::

    <folder>/<table>/run=000002-1f3a9c0e/...     table data written by the second run
    <folder>/_completed/000002-1f3a9c0e.refresh  empty commit marker, written last

Readers only see runs that have a commit marker. All tables in a run therefore commit atomically,
an interrupted run leaves the previous state intact, and no data is overwritten or deleted.
Assumes a single writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbstone.errors import IntegrityError
from curbstone.runtime import new_scratch_path
from curbstone.sources.files import (
    create_marker,
    list_dir,
    move_atomically,
    qualify_path,
)
from curbstone.sources.tables import create_empty_df


@dataclass(frozen=True)
class Run:
    """One execution of a job."""

    folder: str
    run_id: str
    label: str

    def path(self, table: str) -> str:
        """Return this run's output path for `table`."""
        return f"{self.folder}/{table}/run={self.run_id}"

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `rows` to this run's partition of `table` and read them back."""
        rows.write.partitionBy(*partition_by).parquet(self.path(table))
        written_df = rows.sparkSession.read.schema(rows.schema).parquet(
            self.path(table)
        )
        return written_df.select(*rows.columns)

    def save_model(self, model: Model) -> Model:
        """Save a trained MLlib `model` to this run's ``model`` path and return it reloaded."""
        model.save(self.path("model"))
        return type(model).load(self.path("model"))


class RunStore:
    """Tables versioned by run under `folder`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = qualify_path(spark, folder or new_scratch_path(spark))

    @contextmanager
    def run(self, label: str) -> Iterator[Run]:
        """Start a run and commit its writes if the block exits without an error."""
        previous_runs = self.runs()
        run = Run(
            self.folder, f"{len(previous_runs) + 1:06d}-{uuid.uuid4().hex[:8]}", label
        )
        yield run
        if self.runs() != previous_runs:
            raise IntegrityError(
                f"another writer changed {self.folder} during this run"
            )
        create_marker(self.spark, f"{self.folder}/_completed/{run.run_id}.{label}")

    def runs(self, table: str | None = None) -> list[Run]:
        """List committed runs, oldest first, optionally only those that wrote to `table`."""
        markers = list_dir(self.spark, f"{self.folder}/_completed")
        runs = [Run(self.folder, *marker.split(".", 1)) for marker in markers]
        if table is None:
            return runs
        run_dirs = set(list_dir(self.spark, f"{self.folder}/{table}"))
        return [run for run in runs if f"run={run.run_id}" in run_dirs]

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as the latest snapshot of `table` in a new run and read them back."""
        with self.run(table) as run:
            return run.write(table, rows)

    def publish(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace ``<folder>/<table>`` with `rows` as a plain Parquet dataset and read it back.

        The data is written to a staging directory and then swapped in. The previous version is
        archived under ``_earlier``.
        """
        with self.run(table) as run:
            run.write(f"_incoming/{table}", rows, partition_by)
            path = f"{self.folder}/{table}"
            if table in list_dir(self.spark, self.folder):
                move_atomically(
                    self.spark, path, f"{self.folder}/_earlier/{table}", run.run_id
                )
            move_atomically(
                self.spark, run.path(f"_incoming/{table}"), self.folder, table
            )
        return self.spark.read.schema(rows.schema).parquet(path)

    def latest_partitions(self, table: str) -> dict[str, str]:
        """Map each partition value to its latest path, for a table replaced per partition."""
        return {
            name.partition("=")[2]: f"{run.path(table)}/{name}"
            for run in self.runs(table)
            for name in list_dir(self.spark, run.path(table))
            if "=" in name
        }

    def latest(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the latest snapshot of a full-refresh table (empty before the first run)."""
        return self._read(
            table, [run.path(table) for run in self.runs(table)[-1:]], schema
        )

    def appended(self, table: str, schema: StructType | str) -> DataFrame:
        """Read all committed runs of an append-only table (empty before the first run)."""
        return self._read(table, [run.path(table) for run in self.runs(table)], schema)

    def partitioned(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the `latest_partitions` of a table (empty before the first run)."""
        return self._read(table, list(self.latest_partitions(table).values()), schema)

    def _read(
        self, table: str, paths: list[str], schema: StructType | str
    ) -> DataFrame:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}"
        )
        return reader.parquet(*paths).select(*schema.names)
