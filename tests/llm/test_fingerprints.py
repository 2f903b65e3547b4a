from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from curbstone.llm import queries
from curbstone.llm.fingerprints import MultisetHash, compare_revisions
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents

HASHER = MultisetHash()


def evaluate_columns(spark, *columns):
    return list(
        spark.range(1)
        .select(*(c.alias(f"c{n}") for n, c in enumerate(columns)))
        .first()
    )


def of(text, hasher=HASHER):
    return hasher.of(F.lit(text))


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "a\nb\nB", "a b b"]
    original, reordered, *others = map(tuple, evaluate_columns(spark, *map(of, texts)))
    assert original == reordered
    assert len({original, *others}) == len(texts) - 1


@pytest.mark.parametrize("hasher", [HASHER, MultisetHash(lanes=5, bits=12)])
def test_incremental_updates_match_full_rehash(spark, hasher):
    stored = hasher.to_hex(of("a\nb\n" + "c\n" * 5000, hasher))
    updated = hasher.insert(
        hasher.delete(hasher.from_hex(stored), F.lit("c\n" * 4999)), F.lit("d")
    )
    actual, expected = evaluate_columns(spark, updated, of("a\nd\nb\nc", hasher))
    assert actual == expected


def test_aggregate_fingerprint_matches_concatenated_text(spark):
    docs = documents(spark, enumerate(["a\nb", None, "c", "a\nb"]))
    total = docs.select(HASHER.of("text").alias("own")).agg(HASHER.total(F.col("own")))
    assert list(total.first()) == evaluate_columns(spark, of("a\na\nb\nb\nc"))


def test_similarity_approximates_paragraph_overlap(spark):
    def hash_lines(start):
        return of("\n".join(map(str, range(start, start + 40))))

    similarities = [
        HASHER.likeness(hash_lines(0), hash_lines(shift)) for shift in (0, 4, 20, 40)
    ]
    assert evaluate_columns(spark, *similarities) == pytest.approx(
        [1, 0.9, 0.5, 0], abs=0.2
    )
    empty_text_similarities = [
        HASHER.likeness(of(""), of(text)) for text in (None, "a")
    ]
    assert evaluate_columns(spark, *empty_text_similarities) == [1, 0]


def test_compares_edge_case_rows_without_udfs_or_shuffle(awkward_docs, no_docs, capsys):
    revision_cols = {
        "edited_text": F.col("text"),
        "next_text": F.lit(None).cast("string"),
    }
    result = compare_revisions(awkward_docs.withColumns(revision_cols))
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    assert to_multiset(result.drop("fingerprint", "edited_fingerprint")) == to_multiset(
        (doc_id, len(text), sha256(text.encode()).hexdigest(), 1.0, float(not text))
        for doc_id, text in texts
    )
    result.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert compare_revisions(no_docs.withColumns(revision_cols)).collect() == []


def test_job_fingerprints_match_iff_paragraph_multisets_match(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    rows = queries.multiset_fingerprints(spark, sample).join(docs, "doc_id").collect()
    pairs = {(row.fingerprint, tuple(sorted(row.text.split("\n")))) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({lines for _, lines in pairs}) < len(rows)
    )
