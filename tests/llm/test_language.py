import re
import zlib
from collections import Counter

import pytest

from curbstone.llm import language, queries
from curbstone.llm.language import LanguageProfiles
from tests.llm.corpus import documents, prose

SYLLABLES = {"xa": "ka lo mi ren sta", "xb": "ka lé qui oux sta", "xc": "да ну ро ки"}


def reference_profile(texts, size):
    counts = Counter(
        f" {word} "[start : start + length]
        for text in texts
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for length in (1, 2, 3)
        for start in range(len(word) + 3 - length)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def predict_languages(profiles, docs, **options):
    rows = docs.select("text", profiles.identify("text", **options)).collect()
    return {text: tuple(prediction) for text, prediction in rows}


def test_matches_reference_out_of_place_distance(spark):
    rows = [
        (n, prose(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    profiles = LanguageProfiles.learn(documents(spark, rows), longest_gram=3, size=60)
    references = {
        lang: reference_profile([r[1] for r in rows if r[2] == lang], 60)
        for lang in SYLLABLES
    }
    unseen = [
        prose(n, n, syllables) for syllables in SYLLABLES.values() for n in range(6, 12)
    ] + ["zzz"]
    predictions = predict_languages(
        profiles, documents(spark, enumerate(unseen)), document_size=40
    )
    for text in unseen:
        doc_ranks = list(enumerate(reference_profile([text], 40)))
        (best_distance, lang), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(ranked.index(ngram) - rank) if ngram in ranked else 60
                    for rank, ngram in doc_ranks
                ),
                name,
            )
            for name, ranked in references.items()
        )
        assert predictions[text] == (
            lang,
            pytest.approx(1 - best_distance / second_distance),
        )


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    text = prose("blocks", 200)
    expected = [part.tolist() for part in language._count_ngrams(text, 4)]
    for block_size in (7, 8, 9, len(text) + 1):
        monkeypatch.setattr(language, "_BLOCK_CHARS", block_size)
        assert [part.tolist() for part in language._count_ngrams(text, 4)] == expected


def test_prediction_uses_full_text(spark):
    rows = [
        (0, prose(lang, 300, syllables), lang) for lang, syllables in SYLLABLES.items()
    ]
    text = prose(1, 2000, SYLLABLES["xa"]) + prose(2, 100_000, SYLLABLES["xc"])
    profiles = LanguageProfiles.learn(documents(spark, rows))
    assert (
        predict_languages(profiles, documents(spark, [(1, text)]), document_size=50)[
            text
        ][0]
        == "xc"
    )


def test_texts_without_letters_are_undetermined(awkward_docs):
    for text, (lang, score) in predict_languages(
        LanguageProfiles.learn(awkward_docs), awkward_docs
    ).items():
        if any(map(str.isalpha, text or "")):
            assert lang in ("en", "fr") and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_empty_training_set_predicts_undetermined(no_docs, awkward_docs):
    profiles = LanguageProfiles.learn(no_docs)
    assert set(predict_languages(profiles, awkward_docs).values()) == {("und", 0)}
    assert predict_languages(profiles, no_docs) == {}


def test_job_is_accurate_on_held_out_documents(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    rows = queries.rank_order_languages(spark, sample).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)
