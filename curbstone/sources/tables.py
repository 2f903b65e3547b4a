"""The input tables and their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from curbstone.errors import SchemaError

# A `data_dir` with this prefix refers to a catalog namespace rather than a directory.
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Table:
    """An input table definition. Missing `optional` columns are read as null."""

    name: str
    ddl: str
    optional: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. Parsing the DDL requires an active SparkSession."""
        return StructType.fromDDL(self.ddl)

    def load(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read Parquet or ORC files at `path` with the declared schema.

        Raises `SchemaError` for missing required columns, which Spark would silently read as null.
        """
        find_fields(spark.read.load(path, file_format).schema, self._needed, path)
        return spark.read.load(path, file_format, self.schema)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, or the catalog table for ``catalog:<namespace>``."""
        if data_dir.startswith(CATALOG_PREFIX):
            return self.from_catalog(
                spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{self.name}"
            )
        return self.load(spark, f"{data_dir}/{self.name}.parquet")

    def from_catalog(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table or view `name` with the declared schema."""
        return self._declared(spark.table(name), name)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the same source as `read`, but as a stream. Spark tracks the processed files."""
        reader = spark.readStream
        if data_dir.startswith(CATALOG_PREFIX):
            name = f"{data_dir.removeprefix(CATALOG_PREFIX)}.{self.name}"
            return self._declared(reader.table(name), name)
        # A glob pattern allows the path to be either a single file or a directory.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return reader.schema(self.schema).parquet(pattern, recursiveFileLookup=True)

    @property
    def _needed(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]

    def _declared(self, rows: DataFrame, source: str) -> DataFrame:
        find_fields(rows.schema, self._needed, source)
        return rows.to(self.schema)


def find_fields(
    schema: StructType, names: Iterable[str], source: str
) -> dict[str, StructField]:
    """Look up `names` in `schema` case-insensitively. Raise `SchemaError` if any are missing."""
    fields_by_name = {field.name.lower(): field for field in schema}
    resolved_fields = {name: fields_by_name.get(name.lower()) for name in names}
    if missing := [name for name, field in resolved_fields.items() if field is None]:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing)}")
    return resolved_fields


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


RAW_TRIPS = Table(
    "raw_trips",
    """
    vendorid int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int,
    trip_distance double, ratecodeid int, store_and_fwd_flag string, pulocationid bigint,
    dolocationid bigint, payment_type int, fare_amount double, extra double, tip_amount double,
    tolls_amount double, total_amount double, loaded_at timestamp_ntz
    """,
    optional=("store_and_fwd_flag", "extra"),
)

ZONE_CROSSWALK = Table(
    "zone_crosswalk", "location_id bigint, golden_zone_id bigint, active_flag boolean"
)

GOLDEN_ZONES = Table(
    "golden_zones",
    "golden_zone_id bigint, canonical_zone_name string, borough string, current_flag boolean",
)

ZONE_SNAPSHOTS = Table(
    "zone_snapshots",
    """
    locationid bigint, borough string, zone string, service_zone string, snapshot_ts timestamp_ntz
    """,
)

ZONE_BULK_HISTORY = Table(
    "zone_bulk_history",
    """
    zone_bk_location_id bigint, zone_name string, borough string, service_zone string,
    updated_by string, change_reason string, version int, effective_from_ts timestamp_ntz,
    effective_to_ts timestamp_ntz, is_current boolean
    """,
)

ZONE_VERSIONS = Table(
    "zone_versions",
    """
    sk_zone_id string, zone_bk_location_id bigint, zone_name string, borough string,
    service_zone string, version int, effective_from_ts timestamp_ntz,
    effective_to_ts timestamp_ntz, is_current boolean, created_at timestamp_ntz, created_by string,
    updated_at timestamp_ntz, updated_by string, approved_at timestamp_ntz, approved_by string,
    approval_reason string, change_reason string, rollback_of_version int
    """,
)

VERSION_AUDIT = Table(
    "version_audit",
    """
    audit_id string, entity string, record_bk string, action string, actor string, reason string,
    at_ts timestamp_ntz, details string
    """,
)

ZONE_REQUESTS = Table(
    "zone_requests",
    """
    request_id bigint, requested_at timestamp_ntz, action string, zone_bk_location_id bigint,
    zone_name string, borough string, service_zone string, sk_zone_id string, target_version int,
    actor string, reason string
    """,
)

HISTORY_LOOKUPS = Table(
    "history_lookups",
    "lookup_id bigint, location_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz",
)

RELEASE_APPROVALS = Table(
    "release_approvals",
    "approval_id bigint, load_date date, actor string, reason string, decided_at timestamp_ntz",
)
