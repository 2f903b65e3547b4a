import random

from curbstone.llm import queries
from curbstone.llm.passages import SpanRule, deduplicate_passages
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    prose,
    split_words,
)


def remaining(spark, rows, rule=SpanRule()):
    return dict(
        deduplicate_passages(documents(spark, rows), rule)["doc_id", "text"].collect()
    )


def test_matches_sequential_reference_deduplication(spark, any_limits):
    rng = random.Random(0)
    corpus = [rng.choices("abcdefg", k=rng.randrange(12)) for _ in range(80)]
    seen, expected = set(), {}
    for doc_id, sentences in enumerate(corpus):
        removed = set()
        for i in range(len(sentences) - 2):
            if (span := tuple(sentences[i : i + 3])) in seen:
                removed |= {i, i + 1, i + 2}
            seen.add(span)
        expected[doc_id] = "".join(
            f"{s}. " for i, s in enumerate(sentences) if i not in removed
        )
    rows = [
        (doc_id, "".join(f"{s}. " for s in doc)) for doc_id, doc in enumerate(corpus)
    ]
    assert remaining(spark, rows[::-1], SpanRule(3, 1, 1000)) == expected != dict(rows)


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = prose("passage", 70)
    rows = [(n, f"{prose(n)}\n{passage}\n{prose(-n - 0.5)}") for n in range(60)]
    rows += [(None, passage.upper().replace(" ", "  ")), (99, prose("clean"))]
    expected = {n: text.replace(f"{passage}\n", "") if n else text for n, text in rows}
    assert remaining(spark, rows) == expected | {None: ""}


def test_spans_adapt_to_sentence_length(spark):
    long_sentence = " ".join(split_words(prose("long", 60).replace(".", "")))
    rows = [(n, f"Yes. No! Why?\n{prose(n)} {long_sentence}。Fin") for n in range(2)]
    assert remaining(spark, rows) == {0: rows[0][1], 1: f"Yes. No! Why?\n{prose(1)} "}


def test_detects_duplicates_at_any_offset_in_unpunctuated_text(spark):
    rng = random.Random(1)

    def random_words(count, prefix):
        return [f"{prefix}{rng.getrandbits(40):x}" for _ in range(count)]

    rows = []
    for passage in (random_words(51, "shared") for _ in range(200)):
        for sep in (" ", " \t"):
            before, after = (random_words(rng.randrange(60), "own") for _ in range(2))
            rows.append((len(rows), sep.join([*before, *passage, *after])))
    result = remaining(spark, rows)
    assert all(result[doc_id] == text for doc_id, text in rows[::2])
    for doc_id, text in rows[1::2]:
        assert result[doc_id].count("own") == text.count("own")
        assert result[doc_id].count("shared") <= 51 - 20


def test_long_run_of_periods_is_one_sentence_boundary(spark):
    text = "word " * 30 + ". " * 200_000 + "other " * 30
    (row,) = deduplicate_passages(documents(spark, [(1, text)])).collect()
    assert (row.text, row.n_sentences) == (text, 2)


def test_edge_case_rows_are_returned_once_and_unchanged(awkward_docs, no_docs):
    result = deduplicate_passages(awkward_docs).drop("n_sentences")
    assert to_multiset(result) == to_multiset(
        {(*row[:2], 0, 0) for row in make_edge_case_rows()}
    )
    assert deduplicate_passages(no_docs).collect() == []


def test_job_removes_duplicate_text_and_preserves_unique_documents(spark, sample):
    results = {
        row.doc_id: row for row in queries.sentence_span_dedup(spark, sample).collect()
    }
    seen_texts, seen_ngrams = set(), set()
    for doc in (
        spark.read.parquet(f"{sample}/documents.parquet").orderBy("doc_id").collect()
    ):
        result, words = results[doc.doc_id], split_words(
            doc.text.lower().replace(".", " ")
        )
        ngrams = [tuple(words[i : i + 20]) for i in range(len(words) - 19)]
        assert result.removed_chars == len(doc.text) - len(result.text)
        if doc.text in seen_texts and len(words) >= 25:
            assert result.text == ""
        if len(set(ngrams) - seen_ngrams) == len(ngrams):
            assert result.text == doc.text
        seen_texts.add(doc.text)
        seen_ngrams.update(ngrams)
