"""Test rollbacks to same-batch versions for locations with too many requests for one task."""

import random
from datetime import datetime, timedelta
from unittest.mock import patch

from curbstone import runtime
from curbstone.operators import replay
from curbstone.operators.stewardship import resolve_request_outcomes
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.tables import ZONE_REQUESTS, ZONE_VERSIONS
from tests.one_by_one import SequentialModel
from tests.support import create_df, read_rows, rows_of


def make_requests(specs):
    """Build a request per (location, payload): upsert a zone name or roll back to a version."""
    return [
        dict.fromkeys(ZONE_REQUESTS.schema.names)
        | {
            "request_id": n,
            "requested_at": datetime(2030, 1, 1) + timedelta(seconds=n // 2),
        }
        | {LOCATION: location, "actor": "ann", "borough": "East"}
        | (
            {"action": "UPSERT", "zone_name": payload}
            if isinstance(payload, str)
            else {"action": "ROLLBACK", "target_version": payload}
        )
        for n, (location, payload) in enumerate(specs)
    ]


def assert_matches_sequential_model(spark, history, requests):
    inputs = create_df(spark, ZONE_REQUESTS.ddl, requests), create_df(
        spark, ZONE_VERSIONS.ddl, history
    )
    outcomes = runtime.checkpoint(resolve_request_outcomes(*inputs, ZONES))
    model = SequentialModel(history, requests)
    new_versions = outcomes.where("outcome IN ('created', 'changed', 'restored')")
    assert rows_of(new_versions, "record", "version", "content.zone_name") == sorted(
        (row[LOCATION], row["version"], row["zone_name"])
        for row in model.history()
        if "sk_zone_id" not in row
    )
    rejected = outcomes.where("outcome = 'refused'")
    assert rows_of(rejected, "request_id") == [
        (req_id,) for req_id in sorted(model.refused)
    ]


def test_hot_key_with_few_rollbacks_replays_few_requests_sequentially(spark):
    specs = [(7, name) for name in random.Random(0).choices("abc", k=6000)]
    for idx, target in {500: 40, 2000: 1000, 2001: 5000, 4000: 334, 5999: 3000}.items():
        specs[idx] = 7, target
    with (
        runtime.settings(spark, {runtime.GROUP_ROWS_KEY: "500"}),
        patch.object(replay, "_walk", wraps=replay._walk) as walk_spy,
    ):
        assert_matches_sequential_model(spark, [], make_requests(specs))
    assert walk_spy.call_args.args[0].count() < 50


def test_frequent_rollbacks_to_resolvable_versions_skip_sequential_replay(spark):
    rng = random.Random(2)
    specs = [(7, name) for name in rng.choices("abc", k=6000)]
    for idx in range(100, 6000, 3):
        # Later targets are assigned version numbers only after earlier rollbacks are resolved.
        specs[idx] = 7, rng.randint(1, 40 if idx < 2000 else 1000)
    specs[50], specs[3000] = (7, 45), (7, 9000)
    with (
        runtime.settings(spark, {runtime.GROUP_ROWS_KEY: "500"}),
        patch.object(replay, "_walk", wraps=replay._walk) as walk_spy,
    ):
        assert_matches_sequential_model(spark, [], make_requests(specs))
    assert sum(call.args[0].count() for call in walk_spy.call_args_list) == 0


def test_random_upserts_and_rollbacks_match_sequential_model(spark, sample):
    rng = random.Random(1)
    history = read_rows(sample, "zone_versions")
    existing_locations = sorted({row[LOCATION] for row in history})[:30]
    specs = []
    for location in [*existing_locations, *range(-30, 0)]:
        rollback_rate = rng.choice([0.03, 0.2, 0.6])
        for idx in range(80):
            target = rng.choice([None, *range(-1, idx + 3)])
            specs.append(
                (
                    location,
                    target if rng.random() < rollback_rate else rng.choice("abc"),
                )
            )
    with runtime.settings(
        spark, {runtime.GROUP_ROWS_KEY: "30", runtime.REPLAY_ROWS_KEY: "30"}
    ):
        assert_matches_sequential_model(spark, history, make_requests(specs))
