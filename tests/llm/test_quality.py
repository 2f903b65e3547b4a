import math
import random
from collections import Counter
from itertools import product

import duckdb
import pytest

from curbstone.llm import queries, sql
from curbstone.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, score_quality
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    prose,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "#é\t", "\n", " \n", "\r"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    scores, _ = score_quality(documents(spark, rows))
    assert to_multiset(scores.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *reference_counts(t)) for n, t in rows
    )


def test_scores_every_edge_case_row(awkward_docs):
    scores, _ = score_quality(awkward_docs)
    expected = ((row[0], *reference_counts(row[1])) for row in make_edge_case_rows())
    assert to_multiset(scores.select("doc_id", *COUNT_COLUMNS)) == to_multiset(expected)
    assert scores.where("kept IS NULL OR kept AND base_failed").count() == 0


def test_empty_input_falls_back_to_prior(no_docs):
    scores, model = score_quality(no_docs)
    assert scores.count() == 0
    assert model.good_share == pytest.approx(0.8)


def test_accuracies_are_recovered_without_labels():
    good_accs = [0.95, 0.9, 0.8, 0.7, 0.6]
    bad_accs = [0.9, 0.6, 0.95, 0.7, 0.5]

    def likelihood(votes, label, accuracies):
        vote_probs = (
            {label: 0.8 * a, -label: 0.8 * (1 - a), ABSTAIN: 0.2} for a in accuracies
        )
        return math.prod(
            probs[vote] for probs, vote in zip(vote_probs, votes, strict=True)
        )

    pattern_counts = {
        votes: round(
            7e6 * likelihood(votes, GOOD, good_accs)
            + 3e6 * likelihood(votes, BAD, bad_accs)
        )
        for votes in product([GOOD, ABSTAIN, BAD], repeat=5)
    }
    model = LabelModel.fit(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.001)
    assert model.on_good == pytest.approx(good_accs, abs=0.001)
    assert model.on_bad == pytest.approx(bad_accs, abs=0.001)
    assert model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5


def test_tolerates_single_rule_violation_and_rejects_corrupted_text(spark):
    clean = [prose(n) for n in range(80)] + [prose("unfinished").replace(".", "")]
    # Synthetic text, deliberately corrupted for this test.
    corrupted = [
        sep.join(split_words(prose(f"{sep}{n}").upper()))
        for sep in ("### ", " | ")
        for n in range(8)
    ]
    scores, model = score_quality(documents(spark, enumerate(clean + corrupted)))
    rows = scores.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * len(clean) + [False] * len(corrupted)
    assert BAD in rows[len(clean) - 1].votes
    assert [row.quality for row in rows] == pytest.approx(
        [model.posterior(r.votes) for r in rows]
    )


def test_job_matches_sql_and_labels(spark, sample):
    result = queries.quality_votes(spark, sample)
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    assert to_multiset(result.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        conn.sql(sql.TEXT_COUNTS).fetchall()
    )
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    labeled_rows = (
        result.drop("quality").join(labels, "doc_id").where("NOT base_failed").collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labeled_rows) >= 0.97 * len(
        labeled_rows
    )
