"""Tests for near-duplicate detection (checked against brute force) and golden table rebuilds."""

import re
import unicodedata
from datetime import datetime
from itertools import permutations

from curbstone.plans.golden import queries, survivorship
from curbstone.sources.tables import GOLDEN_ZONES, ZONE_CROSSWALK, ZONE_VERSIONS
from tests.support import edit_distance, create_df, read_rows, rows_of


def test_near_duplicates_match_brute_force(spark, data_dir):
    def normalize(name):
        return re.sub(
            r"(?a)\s+", " ", unicodedata.normalize("NFC", name).lower()
        ).strip(" ")

    records = [
        (row["golden_zone_id"], normalize(row["canonical_zone_name"]), row["borough"])
        for row in read_rows(data_dir, "golden_zones")
        if row["current_flag"] and None not in row.values()
    ]
    expected = {}
    for (a, name, borough), (b, other_name, other_borough) in permutations(records, 2):
        if (
            a < b
            and borough == other_borough
            and (distance := edit_distance(name, other_name)) <= 2
        ):
            expected[a, b] = min(distance, expected.get((a, b), distance))
    actual = rows_of(queries.golden_near_duplicates(spark, data_dir))
    assert actual == sorted((*pair, distance) for pair, distance in expected.items())


def test_steward_changes_propagate_to_golden_tables(spark):
    def make_version(location, name, day, approved=False):
        start = datetime(2024, 1, day)
        approval = {"approved_at": start if approved else None}
        attributes = {
            "zone_bk_location_id": location,
            "zone_name": name,
            "borough": "East",
        }
        return {
            **attributes,
            **approval,
            "effective_from_ts": start,
            "is_current": True,
        }

    history = [
        make_version(1, "Elm Park", 1, approved=True),
        make_version(2, "Elm Pk", 9),
        make_version(3, "New", 1),
    ]
    crosswalk = [
        (1, 10, True),
        (1, 5, True),
        (2, 10, True),
        (3, 30, False),
        (4, 20, True),
    ]
    golden = [
        (10, "Elm", "East", True),
        (20, "Oak", "West", True),
        (20, None, "West", True),
    ]
    existing = survivorship.GoldenTables(
        create_df(spark, ZONE_CROSSWALK.ddl, crosswalk),
        create_df(spark, GOLDEN_ZONES.ddl, golden),
    )
    rebuilt = survivorship.build(create_df(spark, ZONE_VERSIONS.ddl, history), existing)
    assert rows_of(rebuilt.crosswalk) == [
        (1, 5, False),
        (1, 10, True),
        (2, 10, True),
        (3, 30, False),
        (3, 31, True),
        (4, 20, True),
    ]
    assert rows_of(rebuilt.golden) == [
        (10, "Elm", "East", False),
        (10, "Elm Park", "East", True),
        (20, None, "West", False),
        (20, "Oak", "West", True),
        (31, "New", "East", True),
    ]


def test_build_resolves_each_governed_location_once_and_is_idempotent(
    spark, data_dir, store
):
    resolved = queries.build_golden_records(spark, data_dir, store.folder).collect()
    assert len(resolved) == len({row.location_id for row in resolved})
    governed_ids = {
        row["zone_bk_location_id"] for row in read_rows(data_dir, "zone_versions")
    }
    assert governed_ids <= {row.location_id for row in resolved if row.resolved}

    tables = (
        store.latest(table.name, table.schema)
        for table in (ZONE_CROSSWALK, GOLDEN_ZONES)
    )
    existing = survivorship.GoldenTables(*tables)
    rebuilt = survivorship.build(ZONE_VERSIONS.read(spark, data_dir), existing)
    assert list(map(rows_of, rebuilt)) == list(map(rows_of, existing))
