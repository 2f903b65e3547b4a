"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within Hamming distance `radius` are near duplicates. Each of 2^(radius + 1) - 1 hash
tables buckets them by a bitmask, and for any `radius` bit positions at least one mask excludes
them all (Pagh, "CoveringLSH", 2016). This guarantees no false negatives.

Identical fingerprints are deduplicated first. Oversized buckets are then split recursively on
their remaining unmasked bits until every bucket is within the size limit.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName
from curbstone.llm.batches import (
    list_lengths,
    map_slices,
    apply_text_udf,
    expand_run_lengths,
)
from curbstone.llm.documents import document_key
from curbstone.operators.graphs import connected_components, local_connected_components
from curbstone.operators.lookup import Lookup

_BITS = 64
_HASH_SEED = 42
_MAX_RADIUS = 5
# Estimated memory for one bucket member's edges during pairwise comparison in a task.
_MEMBER_BYTES = 128


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`: the bitwise majority of its shingles' XXH64 hashes.

    Only A-Z are lower-cased, and tied bits are 0. A text shorter than `shingle_words` words is
    treated as a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return np.frombuffer(
            b"".join(_fingerprint(data, shingle_words) for data in encoded), "<i8"
        )

    return apply_text_udf(text, compute_fingerprints, "bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Grouping is transitive, and ``component_id`` is the smallest id in the connected component. It
    is null only if the component has no non-null id. Null texts and texts with no words are
    matched like any other, and long texts are not truncated. Duplicate rows are preserved. Other
    columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_duplicate_groups(docs, shingle_words, radius)
    return assignments.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_near_duplicates` group, with all columns.

    The row with the smallest ``doc_id`` is kept; ties are broken by a hash of the text.
    """
    assignments = _assign_duplicate_groups(docs, shingle_words, radius)
    canonical_keys = (
        assignments.where(F.col("key") == F.col("first.key")).select("key").distinct()
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending `base_mask`, such that some mask excludes any given `radius` free bits.

    Each free bit is assigned a non-zero vector of radius + 1 bits. The mask for vector v contains
    the bits whose vector has an odd dot product with v. For any `radius` vectors, some v is
    orthogonal to them all. Masks are signed to match Spark's integer types.
    """
    # Assign unit vectors first so that every mask gains a bit even when few bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = [1 << position for position in range(_BITS - 1)] + [-1 << (_BITS - 1)]
    free_bits = [bit for bit in bits if not base_mask & bit]
    labelled_bits = [
        (bit, vectors[idx % len(vectors)]) for idx, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        + sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning exactly the components of the near-duplicate graph.

    Two fingerprints are near duplicates if their Hamming distance is at most `radius`. The
    ``fingerprint`` values in `fingerprints` must be distinct. A task never loads a bucket larger
    than `bucket_rows`, and emits fewer edges than it has members. The limit does not affect the
    resulting components.
    """
    if not 0 <= radius <= _MAX_RADIUS or bucket_rows < 2**radius:
        raise ValueError(
            f"radius must be 0 to {_MAX_RADIUS}, and bucket_rows at least 2 ** radius"
        )
    bucket_keys = ["mask", "bits"]
    is_oversized = F.col("count") > bucket_rows
    pending = fingerprints.select("fingerprint", F.lit(0).alias("mask"))
    masks = [0]
    buckets_by_level = []
    while masks:
        entries = _refine_buckets(pending, masks, radius)
        candidate_buckets = Lookup.computed(
            entries.groupBy(*bucket_keys).count().where("count > 1")
        )
        entries, metrics = runtime.materialize_with_metrics(
            candidate_buckets.join_to(entries, bucket_keys, "inner"),
            masks=F.collect_set(F.when(is_oversized, F.col("mask"))),
        )
        members = F.collect_list("fingerprint").alias("members")
        buckets_by_level.append(
            entries.where(~is_oversized)
            .groupBy(*bucket_keys)
            .agg(members)
            .select("members")
        )
        pending = entries.where(is_oversized)
        masks = metrics["masks"]
    edges = map_slices(
        reduce(DataFrame.union, buckets_by_level),
        partial(_find_spanning_edges, radius),
        "a bigint, b bigint",
        row_bytes=lambda batch: _MEMBER_BYTES * list_lengths(batch["members"]),
    )
    # A retried task may emit different spanning edges. Checkpoint so readers never mix attempts.
    return runtime.checkpoint(edges)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and canonical row (``first``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = runtime.materialize(
        docs.select(document_key().alias("key"), "doc_id", fingerprint)
    )
    doc_ref = F.struct("key", "doc_id")
    distinct_fingerprints = runtime.materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, radius)
    )
    members = runtime.checkpoint(
        distinct_fingerprints.join(components, F.col("fingerprint") == F.col("node"))
    )
    canonical_lookup = Lookup.computed(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    members_with_canonical = canonical_lookup.join_to(
        members.select("fingerprint", "component"), ["component"]
    )
    groups = (
        members_with_canonical.select("fingerprint", "first")
        .unionByName(distinct_fingerprints.where("rows > 1").drop("rows"))
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    assignments = Lookup.computed(groups).join_to(hashed_docs, ["fingerprint"])
    return assignments.withColumn("first", F.coalesce("first", doc_ref))


def _refine_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each fingerprint into one bucket per covering mask that extends its ``mask``."""
    child_masks_sql = ", ".join(
        f"{mask}L, array({', '.join(f'{child}L' for child in covering_masks(radius, mask))})"
        for mask in masks
    )
    exploded = entries.select(
        "fingerprint", F.expr(f"explode(map({child_masks_sql})[mask]) AS mask")
    )
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_spanning_edges(radius: int, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Compare bucket members pairwise and return edges from each to its local component's root."""
    sizes = list_lengths(batch["members"])
    members = batch["members"].flatten().to_numpy()
    bucket_idx, positions = expand_run_lengths(sizes)
    n_remaining = sizes[bucket_idx] - positions - 1
    left_idx = np.arange(len(members))
    matched_pairs = []
    for offset in range(1, sizes.max()):
        left_idx = left_idx[n_remaining[left_idx] >= offset]
        hamming_distance = np.bitwise_count(
            (members[left_idx] ^ members[left_idx + offset]).view(np.uint64)
        )
        matched_pairs.append(left_idx[hamming_distance <= radius] + [[0], [offset]])
    nodes, node_idx = np.unique(members, return_inverse=True)
    roots = nodes[
        local_connected_components(*node_idx[np.hstack(matched_pairs)], len(nodes))
    ]
    return [nodes[roots != nodes], roots[roots != nodes]]


def _fingerprint(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
