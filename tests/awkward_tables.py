"""Edge-case input tables, sampled from small value pools to produce many ties and duplicates.

All data is synthetic, including the malformed timestamps and JSON. The tables satisfy the jobs'
input assumptions: required columns are non-null and the governed version history is consistent.
"""

import json
import random
import uuid
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

HOT_LOCATION = 7
LOCATIONS = [HOT_LOCATION, 1, 2, 3, 4, 5, 6, 8, 9, -10, 2**53, 2**53 + 1]
NAMES = [
    "Elm Park",
    "elm  park ",
    "Elm Parks",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Row",
    "Cafe\N{COMBINING ACUTE ACCENT} Row",
    'Pier 1, "North"\\\r\n(rear)',
    "\U0001f695 Stand",
    "～ Stand",
    "",
]
BOROUGHS = ["East", "West", "west", ""]
SERVICE_ZONES = [None, "", "Core"]
ACTORS = ["ann", "Ann", "bo"]

# The first timestamp falls in the daylight saving time gap of the test session's time zone.
PICKUPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 1, 59, 30),
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 1),
    datetime(2024, 4, 1),
    datetime(1066, 10, 14, 9),
    datetime(9000, 1, 1),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 08:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "0000-01-05 10:00:00",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00.5",
    "2024-1-5 1:00:00",
    "2024-01-05",
    "２０２４-01-05 10:00:00",
]
INVALID_DETAILS = [
    None,
    "",
    "null",
    "7",
    "{",
    '[{"new_version": 1}]',
    '{"new_version": 1} trailing',
    "{'new_version': 1}",
    '{"new_version": "2", "created_version": 1, "sk": 5}',
    '{"new_version": 2.0, "approved_version": 1e0}',
    '{"new_version": 2147483648, "approved_version": -2147483648, "sk": "a\\"b"}',
    '{"note": {"new_version": 3, "new_version": 4}, "approved_version": 2, "sk": null}',
    '{"New_Version": 2, "sk": {"id": "x"}}',
]


def build(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)
    versions = _random_zone_versions(rng)
    return {
        "raw_trips": _with_repeats(rng, [_random_trip(rng) for _ in range(600)]),
        "zone_crosswalk": _with_repeats(rng, [_random_mapping(rng) for _ in range(24)]),
        "golden_zones": _with_repeats(
            rng, [_random_golden_zone(rng) for _ in range(30)]
        ),
        "zone_snapshots": _with_repeats(rng, _random_snapshots(rng)),
        "zone_bulk_history": _with_repeats(
            rng, [_random_bulk_version(rng) for _ in range(50)]
        ),
        "zone_versions": versions,
        "version_audit": _with_repeats(
            rng, [_random_audit_entry(rng) for _ in range(250)]
        ),
        "zone_requests": _with_repeats(
            rng, [_request(rng, n, versions) for n in range(220)]
        ),
        "history_lookups": [_random_lookup(rng, n, versions) for n in range(80)],
    }


def _with_repeats(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 15) + [rows[0]] * 7
    rng.shuffle(rows)
    return rows


def _maybe_null(rng, value, null_probability=0.06):
    return None if rng.random() < null_probability else value


def _random_location(rng):
    return _maybe_null(
        rng, HOT_LOCATION if rng.random() < 0.35 else rng.choice(LOCATIONS)
    )


def _random_attributes(rng, nulls=0.06):
    """Generate zone attributes, biased toward defaults so that many updates are no-ops."""
    use_defaults = rng.random() < 0.6
    return {
        "zone_name": _maybe_null(
            rng, NAMES[0] if use_defaults else rng.choice(NAMES), nulls
        ),
        "borough": _maybe_null(
            rng, BOROUGHS[0] if use_defaults else rng.choice(BOROUGHS), nulls
        ),
        "service_zone": rng.choice(
            SERVICE_ZONES[:2] if use_defaults else SERVICE_ZONES
        ),
    }


def _random_uuid(rng):
    return str(uuid.UUID(int=rng.getrandbits(128), version=4))


def _random_trip(rng):
    def fuzz(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    pickup = rng.choice(PICKUPS)
    dropoff = pickup + timedelta(
        seconds=fuzz(rng.choice([90, 601, 1800, 7200]), [0, -60, 1])
    )
    arrival_base = pickup if pickup.year == 2024 else PICKUPS[0]
    delay = timedelta(
        hours=rng.choice([0, 24, 72, -1, 200]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "vendorid": rng.choice([1, 1, 2, None]),
        "tpep_pickup_datetime": fuzz(pickup.isoformat(" "), INVALID_TIMESTAMPS),
        "tpep_dropoff_datetime": fuzz(dropoff.isoformat(" "), INVALID_TIMESTAMPS),
        "passenger_count": _maybe_null(rng, 1),
        "trip_distance": fuzz(
            2.5, [0.0, -0.0, 200.0, 200.01, -0.25, NAN, INF, -INF, None]
        ),
        "ratecodeid": fuzz(1, [2, 99, None]),
        "store_and_fwd_flag": fuzz("N", [None, *NAMES]),
        "pulocationid": _random_location(rng),
        "dolocationid": _random_location(rng),
        "payment_type": 1,
        "fare_amount": fuzz(10.0, [-10.0, 0.0, 900.0, NAN, INF, None]),
        "extra": rng.choice([0.0, 0.5]),
        "tip_amount": fuzz(0.0, [NAN, None]),
        "tolls_amount": None,
        "total_amount": fuzz(
            12.34, [-50.0, 1000.0, -50.01, 1000.01, 0.0001, NAN, None]
        ),
        "loaded_at": arrival_base + delay,
    }


def _random_mapping(rng):
    return {
        "location_id": _maybe_null(rng, rng.choice(LOCATIONS[:-1])),
        "golden_zone_id": _maybe_null(rng, rng.randrange(1, 22)),
        "active_flag": rng.choice([True, True, False, None]),
    }


def _random_golden_zone(rng):
    return {
        "golden_zone_id": _maybe_null(rng, rng.randrange(1, 20)),
        "canonical_zone_name": _maybe_null(rng, rng.choice(NAMES)),
        "borough": _maybe_null(rng, rng.choice(BOROUGHS[:3])),
        "current_flag": rng.choice([True, True, True, False, None]),
    }


def _random_snapshots(rng):
    rows = []
    for day in range(12):
        for location in [HOT_LOCATION, None, *rng.sample(LOCATIONS[1:], 9)]:
            attributes = _random_attributes(rng)
            snapshot_ts = datetime(2024, 3, 4, 2, 30, 0, 250) + timedelta(days=day)
            record = {
                "locationid": location,
                "zone": attributes.pop("zone_name"),
                **attributes,
            }
            rows.append({**record, "snapshot_ts": snapshot_ts})
    return rows


def _random_bulk_version(rng):
    start = datetime(2024, 3, 1) + timedelta(days=rng.choice([*range(9), 30]))
    return {
        "zone_bk_location_id": _random_location(rng),
        **_random_attributes(rng),
        "updated_by": "loader",
        "change_reason": "load",
        "version": rng.randrange(1, 4),
        "effective_from_ts": start,
        "effective_to_ts": _maybe_null(
            rng, start + timedelta(days=rng.randrange(-1, 3)), 0.3
        ),
        "is_current": rng.random() < 0.35,
    }


def _random_zone_versions(rng):
    rows = []
    for location in LOCATIONS[:-3] + LOCATIONS[-1:]:
        num_versions = 40 if location == HOT_LOCATION else rng.randrange(1, 5)
        days = [
            datetime(2023, 11, 1) + timedelta(days=day)
            for day in (0, 9, 30, 61, 90, 122)
        ]
        starts = sorted(rng.choices(days + PICKUPS[:5], k=num_versions))
        for version, (start, end) in enumerate(
            zip(starts, [*starts[1:], None]), start=1
        ):
            approved_at = _maybe_null(
                rng, start + timedelta(minutes=rng.randrange(-5, 999)), 0.4
            )
            target = (
                rng.choice([None, version - 1, version - 1, rng.randrange(version)])
                or None
            )
            rows.append(
                {
                    "sk_zone_id": _random_uuid(rng),
                    "zone_bk_location_id": location,
                    **_random_attributes(rng, nulls=0),
                    "version": version,
                    "effective_from_ts": start,
                    "effective_to_ts": end,
                    "is_current": end is None,
                    "created_at": start,
                    "created_by": rng.choice(ACTORS),
                    "updated_at": end or start,
                    "updated_by": rng.choice(ACTORS),
                    "approved_at": approved_at,
                    "approved_by": approved_at
                    and _maybe_null(rng, rng.choice(ACTORS), 0.2),
                    "approval_reason": approved_at and "checked",
                    "change_reason": _maybe_null(rng, "sign"),
                    "rollback_of_version": target,
                }
            )
    return rows


def _random_audit_entry(rng):
    action = rng.choice(["UPSERT", "APPROVE", "APPROVE", "ROLLBACK", "upsert"])
    field = rng.choice(["new_version", "created_version"])
    details = json.dumps(
        {"approved_version" if action == "APPROVE" else field: rng.randint(1, 3)}
    )
    delay = timedelta(
        hours=rng.choice([0, 1, 168, 169, 400]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "audit_id": _random_uuid(rng),
        "entity": rng.choice(["taxi_zone"] * 6 + ["Taxi_Zone", "vendor"]),
        "record_bk": rng.choice(["7"] * 5 + ["1", "2", "3", "07", "x", "-10"]),
        "action": action,
        "actor": rng.choice(ACTORS),
        "reason": rng.choice([None, "", " ", "sign"]),
        "at_ts": PICKUPS[2] + delay,
        "details": rng.choice(INVALID_DETAILS) if rng.random() < 0.25 else details,
    }


def _request(rng, index, versions):
    stored = rng.choice(versions)
    later_ts = datetime(2024, 4, 1) + timedelta(hours=rng.randrange(30))
    return {
        "request_id": index * 7919 % 1009,
        "requested_at": (
            stored["effective_from_ts"] if rng.random() < 0.15 else later_ts
        ),
        "action": rng.choice(
            ["UPSERT"] * 5 + ["ROLLBACK"] * 4 + ["APPROVE"] * 2 + ["UPSERT "]
        ),
        "zone_bk_location_id": _random_location(rng),
        **_random_attributes(rng),
        "sk_zone_id": rng.choice(
            [stored["sk_zone_id"]] * 5 + [None, stored["sk_zone_id"].upper()]
        ),
        "target_version": _maybe_null(
            rng, rng.choice([rng.randrange(7), rng.randrange(39, 55)])
        ),
        "actor": _maybe_null(rng, rng.choice(ACTORS)),
        "reason": _maybe_null(rng, "sign", 0.3),
    }


def _random_lookup(rng, index, versions):
    def random_ts():
        bounds = [rng.choice(versions)["effective_from_ts"], rng.choice(PICKUPS)]
        return _maybe_null(
            rng, rng.choice(bounds) + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        )

    location = _random_location(rng)
    return {
        "lookup_id": index,
        "location_id": location,
        "start_ts": random_ts(),
        "end_ts": random_ts(),
    }
