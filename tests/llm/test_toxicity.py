"""The insults in this file are nonsense words used as synthetic test data."""

import random
import zlib

import pytest

from curbstone.llm import queries
from curbstone.llm.dictionaries import extract_words
from curbstone.llm.toxicity import ToxicityModel
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, prose
from tests.support import sample_dir

INSULTS = ["grubnik", "zwerf", "fuzzwit", "quaggish"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def fit_model(spark, examples, **fit_kwargs):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    return ToxicityModel.fit(docs, labels, **fit_kwargs)


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def examples():
    return [(insulting(n), 1) if n % 8 == 0 else (prose(n), 0) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_model(spark, examples)


def test_classifies_unseen_texts(spark, model):
    assert min(score_texts(spark, model, map(insulting, range(1000, 1030)))) > 0.7
    assert max(score_texts(spark, model, map(prose, range(2000, 2100)))) < 0.3


def test_detects_insults_despite_case_punctuation_and_text_length(spark, model):
    obfuscated_text = insulting("loud").upper().replace(" ", "!! ")
    long_text = f"{prose('long', 20_000)} {insulting(1)} {insulting(2)}"
    assert min(score_texts(spark, model, [obfuscated_text, long_text])) > 0.3


def test_single_word_has_compression_savings_only_if_toxic(model):
    savings = model.dictionaries.comparer()
    assert all(savings([insult]).sum() > 0 for insult in INSULTS)
    assert savings(["lantern"]).sum() == savings([]).sum() == 0


@pytest.mark.parametrize("insult", INSULTS)
def test_toxic_word_flags_window_at_any_position(model, insult):
    savings = model.dictionaries.comparer()
    words = extract_words(prose("around", 400))
    texts = (
        [*words[:position], insult, *words[position:]]
        for position in range(len(words) + 1)
    )
    assert min(savings(text).max() for text in texts) >= model.min_saving


def test_toxic_word_as_suffix_has_no_compression_savings(model):
    savings = model.dictionaries.comparer()
    assert savings([f"lantern{insult}" for insult in INSULTS]).sum() == 0


def test_fit_on_small_sample_is_deterministic_and_separates_classes(
    spark, examples, model
):
    small_model = fit_model(spark, examples, class_rows=60, class_bytes=30_000)
    assert (
        model
        != small_model
        == fit_model(spark, examples, class_rows=60, class_bytes=30_000)
    )
    toxic_score, non_toxic_score = score_texts(
        spark, small_model, [insulting("new"), prose("new")]
    )
    assert non_toxic_score < 0.3 < toxic_score


def test_duplicated_toxic_text_does_not_make_neutral_words_toxic(spark, examples):
    neutral_words = " windmill harbour lantern" * 3
    duplicates = [(f"{insulting('copied')}{neutral_words} {n}", 1) for n in range(100)]
    assert (
        score_texts(
            spark, fit_model(spark, examples + duplicates), [prose(0.5) + neutral_words]
        )[0]
        < 0.3
    )


def test_drop_toxic_keeps_edge_case_rows_and_handles_empty_input(
    model, awkward_docs, no_docs
):
    assert to_multiset(model.drop_toxic(awkward_docs, 0.3)) == to_multiset(awkward_docs)
    assert model.drop_toxic(no_docs, 0.3).collect() == []


def test_edge_case_labels_produce_valid_probabilities(spark, awkward_docs):
    labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (5, 0),
        (5, 1),
        (6, 0),
        (9, 0),
        (404, 1),
    ]
    model = ToxicityModel.fit(
        awkward_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(
        0 < score < 1
        for score in score_texts(
            spark, model, [row[1] for row in make_edge_case_rows()]
        )
    )


@pytest.mark.parametrize("labelled", [[], [("only ordinary", 0)], [("only toxic", 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, labelled):
    assert score_texts(spark, fit_model(spark, labelled), [None, "", "only toxic"]) == [
        0,
        0,
        0,
    ]


def test_job_meets_f1_threshold_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.compression_toxicity(spark, data_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = to_multiset((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )
