"""Ingestion of vendor trip files."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.plans.trips.layers import STAGED_TRIPS, stage
from curbstone.sources.catalog import publish_partitions, publish_view
from curbstone.sources.csv_files import read_csv_permissive
from curbstone.sources.files import (
    list_data_files,
    escape_glob_paths,
    iter_path_batches,
)
from curbstone.sources.mixed_parquet import read_by_schema
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import RAW_TRIPS, create_empty_df


def ingest_csv_files(
    landing_dir: str,
    store: RunStore,
    table_name: str,
    multiline: bool = True,
    files_per_run: int = 10_000,
) -> DataFrame:
    """Ingest CSV files under `landing_dir` into the raw catalog table `table_name` and return it.

    The job is idempotent: each file is loaded once. A backlog is loaded in batches of
    `files_per_run`, so an interruption loses at most one batch of work. Malformed records are
    quarantined in the same pass; see `read_malformed_records`. For `multiline`, see
    `read_csv_permissive`.
    """
    spark = store.spark
    loaded_files = store.appended("files", "path string")
    new_files = list_data_files(spark, landing_dir).join(
        loaded_files, "path", "left_anti"
    )
    for paths in iter_path_batches(new_files, files_per_run):
        with store.run("ingest") as run:
            run.write(
                "files", spark.createDataFrame(pa.table({"path": paths})).coalesce(1)
            )
            records = read_csv_permissive(
                spark, escape_glob_paths(paths), RAW_TRIPS.ddl, multiline
            )
            flagged_records = records.withColumn(
                "malformed", F.isnotnull("malformed_record")
            )
            run.write("records", flagged_records, partition_by=["malformed"])
    partitions = {
        run.run_id: f"{run.path('records')}/malformed=false"
        for run in store.runs("records")
    }
    return publish_partitions(
        spark, table_name, f"{store.folder}/records", RAW_TRIPS.schema, partitions
    )


def read_malformed_records(store: RunStore) -> DataFrame:
    """Return the raw text and source file of each record quarantined by `ingest_csv_files`."""
    schema = "source_file string, malformed_record string, malformed boolean"
    return store.appended("records", schema).where("malformed").drop("malformed")


def stage_parquet_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish the Parquet files under `landing_dir` as the staging view, allowing mixed schemas.

    If a file is missing a required column, an error naming the file and column is raised.
    """
    schema_groups = read_by_schema(spark, landing_dir)
    staged = (
        stage(raw, source=first_file) for first_file, raw in schema_groups.items()
    )
    combined = reduce(
        DataFrame.unionByName, staged, create_empty_df(spark, STAGED_TRIPS.schema)
    )
    return publish_view(combined, STAGED_TRIPS.name)
