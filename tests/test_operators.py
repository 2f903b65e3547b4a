"""Test generic operators against brute-force results and check how they handle data skew."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.operators import running
from curbstone.operators.clustering import assign_clusters
from curbstone.operators.graphs import connected_components, resolve_link_chains
from curbstone.operators.linkage import generate_candidate_pairs
from curbstone.operators.lookup import Lookup, update_matched
from curbstone.operators.near_names import find_similar_name_pairs
from curbstone.operators.periods import END, START, Periods
from curbstone.operators.stewardship import resolve_request_outcomes
from curbstone.operators.summaries import (
    find_frequent_values,
    median_summary,
    top_n_per_group,
)
from curbstone.plans.zones import LOCATION, ZONES
from curbstone.sources.tables import ZONE_REQUESTS, ZONE_VERSIONS
from tests.support import (
    assert_same_rows,
    edit_distance,
    create_df,
    get_physical_plan,
    rows_of,
)

PERIODS_SCHEMA = f"key int, version int, {START} timestamp_ntz, {END} timestamp_ntz"


@pytest.fixture
def many_tasks(spark):
    """Force 32 shuffle partitions and disable broadcast joins to expose partition skew."""
    overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        runtime.GROUP_ROWS_KEY: "200",
    }
    with runtime.settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a 60,000-row DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=64).withColumn("key", key)


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_dataframe_join(spark, any_limits, how):
    rng = random.Random(1)
    keys = [1] * 6 + [None] * 3 + [2, 3, 4]
    facts = create_df(
        spark, "key int, a int", [(rng.choice(keys), n % 5) for n in range(150)]
    )
    lookup = create_df(
        spark, "key bigint, b string", [(1, "x"), (1, "x"), (2, None), (None, "z")]
    )
    joined = Lookup.stored(lookup).join_to(facts, ["key"], how)
    assert rows_of(joined) == rows_of(facts.join(lookup, "key", how))


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    def is_shuffled(text_length):
        df = skewed.select(
            "key", F.repeat(F.lit("x"), text_length).alias("text")
        ).distinct()
        return "SortMergeJoin" in get_physical_plan(
            Lookup.computed(df).join_to(skewed, ["key"])
        )

    with runtime.settings(spark, {runtime.BROADCAST_BYTES_KEY: "100000"}):
        assert not is_shuffled(10)
        assert is_shuffled(1000)


@pytest.mark.parametrize("partitioned_by_key", [False, True])
def test_shuffle_join_distributes_hot_key(
    spark, many_tasks, skewed, partitioned_by_key
):
    facts = skewed.repartition("key") if partitioned_by_key else skewed
    lookup = Lookup.stored(spark.range(1000).toDF("key"))
    assert (
        max_partition_share(lookup.join_to(facts.drop("id"), ["key"], "inner")) < 0.15
    )
    assert (
        max_partition_share(lookup.join_to(facts, ["key"], "inner", spread_by=["id"]))
        < 0.15
    )


def test_period_buckets_stay_small_with_outlier_and_clustered_start_times(spark):
    burst = [datetime(2024, 1, 1) + timedelta(microseconds=n) for n in range(2000)]
    starts = [
        datetime(1900, 1, 1),
        *burst,
        *(datetime(2024, 2, day) for day in range(1, 29)),
    ]
    rows = [
        (1, n, *period) for n, period in enumerate(zip(starts, [*starts[1:], None]))
    ]
    periods = Periods(create_df(spark, PERIODS_SCHEMA, rows), "key")
    assert (
        max(
            count for _, count in periods._cells.rows.groupBy("_cell").count().collect()
        )
        <= 33
    )
    facts = create_df(spark, "key int, at timestamp_ntz", [(1, ts) for ts in starts])
    result = periods.as_of(facts, "key", "at", {"version": "version"})
    assert rows_of(result, "version", "at") == list(enumerate(starts))


def test_overlapping_periods_resolve_to_highest_version(spark, any_limits):
    rng = random.Random(3)
    days = [datetime(2024, 1, 1) + timedelta(n) for n in range(120)]
    rows = []
    for version in range(80):
        start = rng.randrange(5, 110)
        end = None if version == 3 else days[start + rng.randrange(6)]
        rows.append((version % 2, version, days[start], end))

    def get_max_active_version(key, ts):
        active = (
            v for k, v, start, end in rows if k == key and start <= ts < (end or ts.max)
        )
        return max(active, default=None)

    facts = [(key, ts) for key in (0, 1, 2) for ts in days]
    result = Periods.exclusive(create_df(spark, PERIODS_SCHEMA, rows), "key").as_of(
        create_df(spark, "key int, at timestamp_ntz", facts),
        "key",
        "at",
        {"version": "version"},
    )
    assert_same_rows(
        result.collect(), ((*fact, get_max_active_version(*fact)) for fact in facts)
    )


def test_update_matched_changes_only_matching_rows(spark):
    rows = [(1, True, 0), (1, False, 0), (2, True, 0)]
    target = create_df(spark, "key int, open boolean, v int", rows)
    source = Lookup.stored(create_df(spark, "key int, new int", [(1, None), (3, 5)]))
    updated = update_matched(
        target, source, ["key"], {"v": F.col("new")}, F.col("open")
    )
    assert rows_of(updated) == [(1, False, 0), (1, True, None), (2, True, 0)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_brute_force(spark, any_limits, keys):
    rng = random.Random(2)
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, microsecond) for microsecond in range(4)
    ]
    key_values = ["a", "a", None, "b"]
    rows = [
        (
            rng.choice(key_values),
            rng.choice(timestamps),
            f'"{n}',
            rng.choice([None] * 5 + [n]),
        )
        for n in range(300)
    ]
    aggregates = {
        "previous": running.previous("v"),
        "following": running.following("v"),
        "before": running.sum_before("v"),
        "after": running.sum_after("v"),
    }
    df = create_df(spark, "key string, at timestamp_ntz, id string, v int", rows)
    result = running.with_running_aggregates(df, keys, ["at", "id"], aggregates)

    def compute_expected_row(row):
        group_rows = sorted(
            other[1:] for other in rows if not keys or other[0] == row[0]
        )
        earlier = [
            v
            for *sort_key, v in group_rows
            if v is not None and tuple(sort_key) < row[1:3]
        ]
        later = [
            v
            for *sort_key, v in group_rows
            if v is not None and tuple(sort_key) > row[1:3]
        ]
        return (
            *row,
            ([None] + earlier)[-1],
            (later + [None])[0],
            sum(earlier),
            sum(later),
        )

    assert_same_rows(result.collect(), map(compute_expected_row, rows))


def test_running_aggregates_redistribute_hot_key_from_single_partition(
    many_tasks, skewed
):
    aggregates = {"position": running.rows_before()}
    ranked = running.with_running_aggregates(
        skewed.repartition("key"), ["key"], ["id"], aggregates
    )
    assert max_partition_share(runtime.checkpoint(ranked)) < 0.15
    assert ranked.where("key = 0 AND position != id / 2").isEmpty()


def test_as_of_join_matches_periods_in_long_history_without_skew(
    spark, many_tasks, skewed
):
    def to_ts(seconds):
        return (
            F.lit("2024-01-01").cast("timestamp_ntz")
            + F.lit(timedelta(seconds=1)) * seconds
        )

    idx = F.col("id")
    periods = spark.range(6000).select(
        F.lit(0).alias("key"),
        "id",
        to_ts(idx * 10).alias(START),
        to_ts(idx * 10 + 10).alias(END),
    )
    facts = skewed.withColumn("at", to_ts(idx))
    result = runtime.checkpoint(
        Periods(periods, "key").as_of(facts, "key", "at", {"id": "period"})
    )
    is_correct = F.col("period").eqNullSafe(
        F.when(F.col("key") == 0, F.floor(idx / 10))
    )
    assert result.where(is_correct).count() == result.count() == 60_000
    assert max_partition_share(result) < 0.15


def test_medians_are_exact(spark, any_limits):
    rng = random.Random(3)
    groups = {
        n: [float(rng.randrange(40)) for _ in range(n)] for n in (1, 2, 3, 4, 90, 91)
    }
    df = create_df(
        spark,
        "key int, v double",
        [(k, v) for k, group in groups.items() for v in group],
    )
    summary = median_summary(df, ["key"], F.col("v"), total=F.sum("v"))
    assert rows_of(summary, "key", "median", "maximum", "count", "total") == [
        (n, statistics.median(group), max(group), n, sum(group))
        for n, group in groups.items()
    ]


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert rows_of(top_df.where("key = 0"), "position", "id") == [
        (1, 59_998),
        (2, 59_996),
    ]


def test_finds_frequent_values_at_exact_threshold_among_many_rare_values(spark):
    items = [*range(100, 9800), *[1] * 100, *[2] * 99, *[3] * 101]
    random.Random(4).shuffle(items)
    df = create_df(spark, "x int", [(item,) for item in items]).repartition(7)
    assert rows_of(find_frequent_values(df, ["x"], 0.01)) == [(1, 100), (3, 101)]


def test_connected_components_of_long_chain_and_star_graphs(spark, any_limits):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 260)
    chain, star = nodes[:200], nodes[200:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (5, 5)] * 2
    labelled = connected_components(create_df(spark, "a bigint, b bigint", edges))
    members = (
        labelled.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted([sorted(chain), sorted(star)])


def test_long_link_chains_resolve_to_terminal_node(spark):
    links = [("a", node, node - 1) for node in range(1, 300)] + [
        ("b", 9, 4),
        ("b", 5, 4),
    ]
    links_df = create_df(spark, "scope string, node int, target int", links)
    expected = [("a", node, 0, node) for node in range(1, 300)] + [
        ("b", 5, 4, 1),
        ("b", 9, 4, 1),
    ]
    assert (
        rows_of(resolve_link_chains(links_df, ["scope"], "node", "target")) == expected
    )


def test_similar_name_pairs_match_brute_force(spark, any_limits):
    rng = random.Random(6)
    alphabet = "ab \U0001f695"

    def mutate(name):
        pos = rng.randrange(len(name) + 1)
        return name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]

    # Most scopes hold only a few variants of one name, so unrelated names cannot mask a missed
    # pair by adding a branch point.
    names = {
        ("dense", "".join(rng.choices(alphabet, k=rng.randrange(6)))) for _ in range(90)
    }
    for scope in range(400):
        name = "".join(rng.choices(alphabet, k=rng.choice([0, 2, 5, 9, 40])))
        names |= {
            (str(scope), text)
            for text in (name, mutate(mutate(name)), mutate(mutate(name)))
        }
    expected = [
        (scope, name, other, edit_distance(name, other))
        for (scope, name), (other_scope, other) in combinations(sorted(names), 2)
        if scope == other_scope and edit_distance(name, other) <= 2
    ]
    assert (
        rows_of(
            find_similar_name_pairs(
                create_df(spark, "scope string, name string", names)
            )
        )
        == expected
    )


@pytest.mark.parametrize("distinct_points, clusters", [(1, 1), (3, 3), (4, 4), (9, 4)])
def test_cluster_count_is_min_of_k_and_distinct_points(
    spark, distinct_points, clusters
):
    points = [([0.0, 0.0],)] * 200 + [
        ([n / 1000, 0.0],) for n in range(distinct_points)
    ]
    assigned = assign_clusters(
        create_df(spark, "point array<double>", points), "point", 4
    ).collect()
    assert len(Counter(row.cluster for row in assigned)) == clusters
    assert len({(tuple(row.point), row.cluster) for row in assigned}) == distinct_points


def test_long_names_match_regardless_of_edit_position(spark):
    base = "".join(random.Random(4).choices("abcé😀", k=192))
    variants = {
        base[:i] + char + base[i + 1 :]
        for i in (0, 63, 64, 128, 191)
        for char in ("", "x")
    }
    names = sorted({base, f"{base}xy", *variants})
    result = find_similar_name_pairs(
        create_df(spark, "scope int, name string", [(1, name) for name in names])
    )
    expected = (pair for pair in combinations(names, 2) if edit_distance(*pair) <= 2)
    assert rows_of(result, "name", "other_name") == sorted(expected)


def test_candidates_per_name_stay_bounded_with_small_vocabulary(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(120)]
    names = {tuple(rng.sample(words, 3)) for _ in range(4000)}
    left = create_df(spark, "name string", [(" ".join(name),) for name in names])
    right = create_df(
        spark, "name string", [(" ".join(reversed(name)),) for name in names]
    )
    pairs = set(rows_of(generate_candidate_pairs(left, right), "left", "right"))
    assert pairs >= {(" ".join(name), " ".join(reversed(name))) for name in names}
    assert len(pairs) < 4 * len(names)


def test_candidates_per_name_stay_bounded_when_all_word_pairs_are_frequent(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(24)]

    def count_candidates(num_names):
        names = {(" ".join(rng.sample(words, 6)),) for _ in range(num_names)}
        names_df = create_df(spark, "name string", names)
        return generate_candidate_pairs(names_df, names_df).count()

    assert all(
        count_candidates(num_names) < 32 * num_names for num_names in (2000, 8000)
    )


def test_name_without_exact_match_pairs_with_entire_oversized_block(spark, any_limits):
    oak_names = ["oak park", *(f"oak {n}" for n in range(40))]
    left = create_df(
        spark, "name string", [("oak pk",), *((f"pk {n}",) for n in range(100, 160))]
    )
    right = create_df(spark, "name string", [(name,) for name in oak_names])
    pairs = generate_candidate_pairs(left, right).where(F.col("left") == "oak pk")
    assert rows_of(pairs, "right") == sorted((name,) for name in oak_names)


@pytest.mark.parametrize("all_have_twins", [False, True])
def test_oversized_blocks_pair_names_with_abbreviations_and_inserted_words(
    spark, all_have_twins
):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(24)]
    true_pairs = {
        (variant, f"{first} {last}")
        for first, last in product(words[:12], words[12:])
        for variant in (
            f"{first} {last}",
            f"{first} {last[0]}{last[-1]}",
            f"{first} z{last[1:]}",
            f"{first} of the {last}",
        )
    }
    left, right = ({pair[side] for pair in true_pairs} for side in (0, 1))
    # Add filler names so that the first word, which all variants share, is the least frequent.
    trailing_words = {word for name in left for word in name.split()[1:]}
    left |= {f"{word} {n}" for word in trailing_words for n in range(100)}
    if all_have_twins:
        right = left
    dfs = (
        create_df(spark, "name string", [(name,) for name in side])
        for side in (left, right)
    )
    assert (
        true_pairs - set(rows_of(generate_candidate_pairs(*dfs), "left", "right"))
        == set()
    )


def test_rollbacks_to_stored_version_are_distributed_across_partitions(
    spark, many_tasks
):
    start = datetime(2024, 1, 1)
    zone = {LOCATION: 7, "borough": "East"}
    stored_version = {
        **zone,
        "zone_name": "Elm",
        "version": 1,
        START: start,
        "is_current": True,
    }
    actions = [
        {"action": "UPSERT", "zone_name": "Oak"},
        {"action": "ROLLBACK", "target_version": 1},
    ]
    requests = [
        {
            **zone,
            **actions[n % 2],
            "request_id": n,
            "requested_at": start,
            "actor": "ann",
        }
        for n in range(6000)
    ]
    history = create_df(spark, ZONE_VERSIONS.ddl, [stored_version])
    outcomes = runtime.checkpoint(
        resolve_request_outcomes(
            create_df(spark, ZONE_REQUESTS.ddl, requests), history, ZONES
        )
    )
    assert max_partition_share(outcomes) < 0.25
    assert rows_of(outcomes, "request_id", "version") == [
        (n, n + 2) for n in range(6000)
    ]
