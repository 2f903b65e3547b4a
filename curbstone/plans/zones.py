"""The zone dimension, shared by the versioning, validation and reporting jobs."""

from datetime import datetime

from curbstone.operators.versioning import Dimension

LOCATION = "zone_bk_location_id"

ZONES = Dimension(
    entity="taxi_zone",
    key=LOCATION,
    surrogate_key="sk_zone_id",
    required=("zone_name", "borough"),
    optional=("service_zone",),
)

# Default as-of time for reports, fixed so that results are reproducible.
REPORT_TIME = datetime(2024, 4, 1)

# Non-nullable columns for each master table.
_VERSION_COLUMNS = (
    LOCATION,
    *ZONES.required,
    "version",
    "effective_from_ts",
    "is_current",
    "updated_by",
)
REQUIRED_COLUMNS = {
    "zone_bulk_history": _VERSION_COLUMNS,
    "zone_versions": (
        *_VERSION_COLUMNS,
        "sk_zone_id",
        "created_at",
        "created_by",
        "updated_at",
    ),
    "version_audit": ("audit_id", "entity", "record_bk", "action", "actor", "at_ts"),
}
