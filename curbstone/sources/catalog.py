"""Helpers for registering results as views and catalog tables for SQL users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view `name` and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Register the Parquet files in `path` as the catalog table `name` and return the table.

    Replacing a table only changes its location, so it is never missing or partially written.
    """
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
    else:
        spark.catalog.createTable(name, path, "parquet", schema)
    return spark.table(name)


def publish_partitions(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_paths: Mapping[str, str],
) -> DataFrame:
    """Create the catalog table `name` at `path` if needed, register its partitions and return it.

    `partition_paths` maps run IDs to Parquet directories, each of which becomes a partition.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}, run string) "
        "USING parquet PARTITIONED BY (run) LOCATION :path",
        {"name": name, "path": path},
    )
    set_partition_locations(spark, name, "run", partition_paths)
    return spark.table(name)


def set_partition_locations(
    spark: SparkSession, name: str, column: str, partition_paths: Mapping[str, str]
) -> None:
    """Add or update partitions of table `name` from a mapping of partition values to directories."""
    partition_spec = f"PARTITION ({column} = :value)"
    for value, path in partition_paths.items():
        params = {"name": name, "value": value, "path": path}
        for clause in (f"ADD IF NOT EXISTS {partition_spec}", f"{partition_spec} SET"):
            spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause} LOCATION :path", params)
    spark.catalog.refreshTable(name)


def quote_identifier(name: str) -> str:
    """Quote a multipart identifier for persisted SQL definitions, which cannot be parameterized."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
