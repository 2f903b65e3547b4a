"""Catalog tables for the zone history and audit log in the master data namespace."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.errors import IntegrityError
from curbstone.functions.times import UTC_NOW_SQL
from curbstone.operators.integrity import (
    find_missing_required,
    count_nulls,
    find_duplicate_keys,
)
from curbstone.plans.history.lookups import register_history_function
from curbstone.plans.stewardship.table import GovernedHistory, location_bucket
from curbstone.plans.zones import LOCATION, REQUIRED_COLUMNS
from curbstone.sources.catalog import set_partition_locations
from curbstone.sources.files import list_dir, qualify_path
from curbstone.sources.run_store import RunStore
from curbstone.sources.tables import VERSION_AUDIT, ZONE_VERSIONS, Table, find_fields


@dataclass(frozen=True)
class MasterTable:
    """A catalog table with a unique `id_column` and SQL `defaults` for omitted columns.

    It is partitioned by an extra column, `partition`, computed by `partition_value` at load time.
    """

    table: Table
    id_column: str
    defaults: Mapping[str, str]
    partition: str
    partition_type: str
    partition_value: Callable[[], Column]

    def name(self, namespace: str) -> str:
        """Return the qualified table name."""
        return f"{namespace}.{self.table.name}"

    def create(self, spark: SparkSession, namespace: str, base_dir: str) -> None:
        """Create the table under `base_dir` if it does not exist, keeping any existing files."""
        name = self.name(namespace)
        location = f"{base_dir}/{self.table.name}"
        if spark.catalog.tableExists(name):
            return
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()} "
            f"DEFAULT {self.defaults.get(field.name, 'NULL')}"
            for field in self.table.schema
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({self.partition} {self.partition_type}) LOCATION :dir",
            {"name": name, "dir": location},
        )
        if list_dir(spark, location):
            spark.catalog.recoverPartitions(name)

    def load(self, df: DataFrame, namespace: str) -> None:
        """Append `df`, using one write time for all timestamp defaults and UUIDs for missing IDs.

        Parquet enforces no constraints, so the batch is validated first. The whole batch is
        rejected on a null required value or a duplicate ID, within it or against existing rows.
        """
        name = self.table.name
        required_columns = REQUIRED_COLUMNS[self.table.name]
        defaults = {self.id_column: "NULL", **self.defaults}
        df = df.withColumns(
            {
                column: F.expr(sql)
                for column, sql in defaults.items()
                if column not in df.columns
            }
        ).withColumn(self.id_column, F.coalesce(self.id_column, F.uuid()))
        find_fields(df.schema, required_columns, f"the load for {name}")
        # Checkpoint so the random UUIDs stay stable across validation, the write and task retries.
        df = runtime.checkpoint(df)

        if invalid_row := find_missing_required(df, required_columns).first():
            raise IntegrityError(
                f"{name} requires {', '.join(invalid_row.missing_columns)}"
            )
        existing_ids = self.read(df.sparkSession, namespace).select(self.id_column)
        all_ids = existing_ids.union(df.select(self.id_column))
        if duplicate := find_duplicate_keys(all_ids, self.id_column).first():
            raise IntegrityError(
                f"{self.id_column} {duplicate[self.id_column]} is repeated"
            )
        with_partition = df.withColumn(self.partition, self.partition_value())
        df.sparkSession.sql(
            "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
            {"name": self.name(namespace)},
            rows=with_partition.hint("rebalance", self.partition),
        )

    def read(self, spark: SparkSession, namespace: str) -> DataFrame:
        """Read the table without its partition column."""
        return spark.table(self.name(namespace)).drop(self.partition)

    def describe(self, spark: SparkSession, namespace: str) -> DataFrame:
        """Return one row per column with its required flag, row count and null count."""
        df = self.read(spark, namespace)
        return count_nulls(df, df.columns).select(
            F.lit(self.table.name).alias("table_name"),
            "column_name",
            F.col("column_name")
            .isin(*REQUIRED_COLUMNS[self.table.name])
            .alias("required"),
            F.col("total_rows").alias("row_count"),
            F.col("null_rows").alias("null_count"),
        )


HISTORY_TABLE = MasterTable(
    ZONE_VERSIONS,
    "sk_zone_id",
    {
        "is_current": "true",
        "effective_from_ts": UTC_NOW_SQL,
        "created_at": UTC_NOW_SQL,
        "updated_at": UTC_NOW_SQL,
    },
    "bucket",
    "int",
    lambda: location_bucket(LOCATION),
)
AUDIT_TABLE = MasterTable(
    VERSION_AUDIT,
    "audit_id",
    {"at_ts": UTC_NOW_SQL},
    "run",
    "string",
    lambda: F.lit("load"),
)
MASTER_TABLES = (HISTORY_TABLE, AUDIT_TABLE)


def create_namespace(spark: SparkSession, namespace: str, base_dir: str) -> None:
    """Create `namespace` and both master tables in `base_dir` if they do not exist."""
    base_dir = qualify_path(spark, base_dir)
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": namespace, "folder": base_dir},
    )
    for table in MASTER_TABLES:
        table.create(spark, namespace, base_dir)


class MasterData(GovernedHistory):
    """A governed history exposed as catalog tables in `namespace`, backed by files in `store`.

    Each run reads the catalog history table. Once it commits, both tables' partition locations are
    set to its files. Initialization repeats this sync to recover from an interrupted job.
    """

    def __init__(self, store: RunStore, namespace: str):
        super().__init__(store)
        self.namespace = namespace
        create_namespace(store.spark, namespace, store.folder)
        self._point_tables_at_runs()

    def adopt(self, history: DataFrame, audit: DataFrame | None = None) -> bool:
        """Seed each empty table with deduplicated rows. Return False if no table is loaded."""
        pending_loads = [
            (table, df)
            for table, df in zip(MASTER_TABLES, (history, audit), strict=True)
            if df is not None and table.read(self.store.spark, self.namespace).isEmpty()
        ]
        for table, df in pending_loads:
            table.load(df.distinct(), self.namespace)
        return bool(pending_loads)

    def apply(self, requests: DataFrame, strict: bool = False) -> bool:
        """Run `GovernedHistory.apply` and publish the result to the catalog tables."""
        applied = super().apply(requests, strict)
        self._point_tables_at_runs()
        return applied

    def audit(self) -> DataFrame:
        """Read the audit table from the catalog."""
        return AUDIT_TABLE.read(self.store.spark, self.namespace)

    def publish_lookup(self) -> None:
        """Persist ``zone_history(location, start, end)`` for sessions that ``USE`` the namespace."""
        table_name = HISTORY_TABLE.name(self.namespace)
        register_history_function(
            self.store.spark, table_name, f"{self.namespace}.zone_history"
        )

    def _partitioned(self) -> DataFrame:
        return self.store.spark.table(HISTORY_TABLE.name(self.namespace))

    def _point_tables_at_runs(self) -> None:
        # Publish the audit log first so readers never see a change without its audit entry.
        audit_paths = {
            run.run_id: run.path("audit") for run in self.store.runs("audit")
        }
        history_paths = self.store.latest_partitions("history")
        for table, paths in (
            (AUDIT_TABLE, audit_paths),
            (HISTORY_TABLE, history_paths),
        ):
            set_partition_locations(
                self.store.spark, table.name(self.namespace), table.partition, paths
            )
