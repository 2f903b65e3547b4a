import random
import string
from itertools import combinations

import pytest
import xxhash

from curbstone.llm import queries
from curbstone.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    prose,
    split_words,
)

UINT64_MASK = 2**64 - 1
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_groups(values, radius):
    pairs = combinations(set(values), 2)
    return groups(
        values,
        ((a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius),
    )


def reference_near_duplicates(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = brute_force_groups([value for _, value in fingerprints], 2)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, fp in fingerprints
            if fp in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def collect_near_duplicates(docs):
    return to_multiset(
        (row[0], row[1] & UINT64_MASK, row[2])
        for row in find_near_duplicates(docs).collect()
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, 0x0F0F0F0F0F0F0F0F, ~0b11111])
def test_masks_cover_all_bit_differences_within_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations([1 << n for n in range(64) if not fixed >> n & 1], radius):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_rows"), [(2, 512), (2, 4), (3, 8)])
def test_skewed_buckets_preserve_connected_components(spark, radius, bucket_rows):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        (rng.choice(centres) ^ sum(1 << n for n in rng.sample(range(36, 64), 4)))
        - 2**63
        for _ in range(700)
    }
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = brute_force_groups(fingerprints, radius)
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert (
        groups(
            fingerprints, find_near_duplicate_edges(df, radius, bucket_rows).collect()
        )
        == expected
    )


def test_near_duplicates_are_grouped_transitively(spark, any_limits):
    words, rows = split_words(prose("edited", 1500)), [
        (n, prose(n)) for n in range(100, 120)
    ]
    for step in range(40):
        words[step * 30] = "changed"
        rows.append((40 - step, " ".join(words)))
    rows += [(n, rows[0][1].upper()) for n in range(200, 230)]
    expected = list(reference_near_duplicates(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    docs = documents(spark, rows)
    assert collect_near_duplicates(docs) == to_multiset(expected)
    assert to_multiset(drop_near_duplicates(docs).select("doc_id")) == to_multiset(
        {row[2:] for row in expected}
    )


def test_edge_case_groups_match_reference(awkward_docs):
    assert collect_near_duplicates(awkward_docs) == to_multiset(
        reference_near_duplicates(make_edge_case_rows())
    )


def test_deduplication_keeps_one_edge_case_row_per_group(awkward_docs):
    deduped_df = drop_near_duplicates(awkward_docs)
    expected = {
        row
        for row in awkward_docs.collect()
        if split_words(row.text) or row.doc_id == 1
    }
    assert (deduped_df.columns, to_multiset(deduped_df)) == (
        awkward_docs.columns,
        to_multiset(expected),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_job_matches_brute_force(spark, sample):
    expected = reference_near_duplicates(
        spark.read.parquet(f"{sample}/documents.parquet").collect()
    )
    assert to_multiset(queries.simhash_groups(spark, sample)) == to_multiset(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
