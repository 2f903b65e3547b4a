"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import product

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size rank words lines first fingerprint mask score position queue ids part bytes "
    "weight count votes draw toxic _range _salt a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=120, syllables="ka lo mi ren sta vu po dex tha ni or bel"):
    """Generate sentences of synthetic words, with occasional short words and line breaks."""
    rng = random.Random(seed)
    parts = syllables.split()
    vocabulary = [
        "".join(word) for size in (2, 3) for word in product(parts, repeat=size)
    ]
    text = ""
    while words > 0:
        size = min(words, rng.randint(6, 14))
        sentence = (
            rng.choice(parts if rng.random() < 0.3 else vocabulary) for _ in range(size)
        )
        text += " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        words -= size
    return text.strip()


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples, padding missing trailing columns with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    records = [
        (*row, len(row[1]) if row[1] is not None else None) for row in padded_rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, partitions), SCHEMA
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, blank/huge/Unicode text, extreme IDs and duplicates."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (None, prose("no id"), "en", "b"),
        (None, prose("no id either"), None, None),
        (None, None, None, None),
        (5, prose("twice"), "fr", "b"),
        (5, prose("twice"), "fr", "b"),
        (5, prose("same id"), "fr", "é"),
        (
            6,
            "ÉA İ ΣΑΣ ǅ 😀 e\u0301 \u0301x\u00a0y\u2028z\x00\x1c\x85 <|endoftext|> I'd",
            "fr",
            "",
        ),
        (7, "one", "en", "a"),
        (8, "One\tTWO", "en", "a"),
        (9, "x" * 300_000, "en", "B"),
        (-(2**63), prose("long", 30_000), "en", "a"),
        (2**63 - 1, "12 34 ... !!", "en", "a"),
    ]


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
