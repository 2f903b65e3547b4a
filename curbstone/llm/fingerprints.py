"""Incremental document fingerprints based on additive multiset hashing.

Each paragraph is hashed to a high-dimensional vector, and a text's fingerprint is the sum of these
vectors modulo a power of two (Bellare and Micciancio, "A new paradigm for collision-free hashing",
1997). The fingerprint is independent of paragraph order and can be updated after an insertion or
deletion without rereading the rest of the text.

The vector entries are small relative to the modulus, so a fingerprint is also a random projection
of the paragraph counts and can be used to estimate text similarity. This design resists accidental
collisions but not adversarial ones. All operations are Spark SQL expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName, evaluate_once, let
from curbstone.llm.documents import empty_if_null

_ENTRY_BITS = 8


@dataclass(frozen=True)
class MultisetHash:
    """A multiset hash of paragraphs, made up of `lanes` sums modulo 2 ** `bits`.

    Paragraphs are split on the `separator` regex. Empty paragraphs are ignored, so null and empty
    texts have the zero fingerprint. Duplicate paragraphs count once per occurrence.
    """

    lanes: int = 128
    bits: int = 24
    separator: str = r"\n"

    def __post_init__(self):
        if self.lanes < 1 or self.bits not in range(12, 49, 4):
            raise ValueError("give at least one lane, of 12 to 48 bits in steps of 4")

    def of(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of `text` as an array of lanes."""
        paragraphs = F.array_remove(F.split(empty_if_null(text), self.separator), "")
        digests = F.transform(
            paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))
        )
        lanes = F.sequence(F.lit(0), F.lit(self.lanes - 1))
        return let(
            digests,
            lambda hashes: F.transform(lanes, lambda lane: self._lane(hashes, lane)),
        )

    def insert(self, fingerprint: Column, paragraphs: ColumnOrName) -> Column:
        """Return the updated fingerprint after inserting the text `paragraphs` at any position."""
        return F.zip_with(
            fingerprint, self.of(paragraphs), lambda a, b: self._wrapped(a + b)
        )

    def delete(self, fingerprint: Column, paragraphs: ColumnOrName) -> Column:
        """Return the updated fingerprint after deleting the text `paragraphs`."""
        return F.zip_with(
            fingerprint, self.of(paragraphs), lambda a, b: self._wrapped(a - b)
        )

    def total(self, fingerprint: Column) -> Column:
        """Aggregate the fingerprints of a group, such as a source or shard, into one."""
        sums = (
            F.sum(fingerprint[lane].cast("decimal(28, 0)"))
            for lane in range(self.lanes)
        )
        return F.array(
            *(self._wrapped(F.zeroifnull(lane)).cast("bigint") for lane in sums)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

        Returns 1 for equal fingerprints and 0 if exactly one is zero. The standard error is at most
        1 / sqrt(`lanes`), provided no paragraph occurs more than 2 ** (`bits` - 8) times.
        """

        def cosine(pair: Column) -> Column:
            a, b = pair[0], pair[1]
            return F.try_divide(
                _dot_product(a, b), F.sqrt(_dot_product(a, a) * _dot_product(b, b))
            )

        similarity = let(F.array(self._signed(left), self._signed(right)), cosine)
        return F.when(left == right, 1.0).otherwise(
            F.least(F.greatest(similarity, F.lit(0.0)), F.lit(1.0))
        )

    def to_hex(self, fingerprint: Column) -> Column:
        """Encode a fingerprint as a fixed-length lowercase hex string."""
        lanes = F.transform(
            fingerprint, lambda lane: F.lpad(F.hex(lane), self.bits // 4, "0")
        )
        return F.lower(F.array_join(lanes, ""))

    def from_hex(self, hex_string: ColumnOrName) -> Column:
        """Decode a fingerprint encoded by `to_hex`."""
        lanes = F.regexp_extract_all(hex_string, F.lit("." * (self.bits // 4)), 0)
        return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("bigint"))

    def _lane(self, digests: Column, lane: Column) -> Column:
        def add_entry(acc: Column, digest: Column) -> Column:
            # Odd entries are symmetric around zero, and their small multiples never wrap to 0.
            return acc + F.shiftright(
                F.xxhash64(lane, digest), 64 - _ENTRY_BITS
            ).bitwiseOR(1)

        return self._wrapped(F.aggregate(digests, F.lit(0).cast("bigint"), add_entry))

    def _wrapped(self, lane: Column) -> Column:
        return F.pmod(lane, F.lit(2**self.bits))

    def _signed(self, fingerprint: Column) -> Column:
        half = 2 ** (self.bits - 1)
        return F.transform(
            fingerprint, lambda lane: self._wrapped(lane + half) - float(half)
        )


def compare_revisions(
    docs: DataFrame, hasher: MultisetHash = MultisetHash()
) -> DataFrame:
    """Fingerprint each row's ``text`` and ``edited_text`` and estimate their similarity.

    ``near_edited`` holds that similarity. ``near_next`` is a baseline that compares ``text`` with
    the unrelated ``next_text``. Null texts are treated as empty, and long texts are not truncated.
    Rows are processed independently without a shuffle, regardless of ``doc_id`` or duplicates.
    Other columns are ignored, and empty input returns no rows.
    """
    original = F.col("own")
    edited = F.col("edited")
    baseline = F.col("other")
    fingerprints_df = docs.select(
        "doc_id",
        evaluate_once(
            n_chars=F.length(empty_if_null("text")).cast("bigint"),
            edited_sha256=F.sha2(empty_if_null("edited_text"), 256),
            own=hasher.of("text"),
            edited=hasher.of("edited_text"),
            other=hasher.of("next_text"),
        ),
    )
    return fingerprints_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hasher.to_hex(original).alias("fingerprint"),
        hasher.to_hex(edited).alias("edited_fingerprint"),
        hasher.likeness(original, edited).alias("near_edited"),
        hasher.likeness(original, baseline).alias("near_next"),
    )


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
