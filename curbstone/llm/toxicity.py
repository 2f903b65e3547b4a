"""Toxicity scoring based on compression distance.

Each text is split into short windows, which are compressed with both a toxic and a non-toxic
Zstandard dictionary. A window is flagged if the toxic dictionary saves enough bytes. That
threshold, and the logistic regression that maps window statistics to a probability, are calibrated
on out-of-fold labelled texts that were not used to train the dictionaries.
"""

import heapq
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import ColumnOrName
from curbstone.llm.batches import apply_text_udf
from curbstone.llm.dictionaries import DictionaryPair, extract_words
from curbstone.llm.documents import empty_if_null

_FOLDS = 3
_MIN_SAVING_CANDIDATES = (1, 2, 4, 6, 8, 10)
_RIDGE, _NEWTON_STEPS = 0.1, 30
_SKETCH_SIZE = 8


class _Example(NamedTuple):
    words: list[str]
    toxic: bool
    weight: float


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the `min_saving` window threshold and logistic `coefficients`."""

    dictionaries: DictionaryPair
    min_saving: int
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        class_rows: int = 3000,
        class_bytes: int = 4 * 2**20,
    ) -> "ToxicityModel":
        """Fit on ``text`` from `docs` and ``toxic`` (0 or 1) from `labels`, joined on ``doc_id``.

        Training uses a deterministic stratified sample of at most `class_rows` untruncated texts
        and `class_bytes` bytes per class. Texts larger than an eighth of `class_bytes` are skipped,
        and near duplicates are removed. Examples are reweighted to the true class proportions.

        Null ids and labels are ignored. An id with several labels is toxic if any label is toxic,
        and an id with several texts counts once. Other columns are ignored. If either class has no
        examples, the model scores every text as 0.
        """
        examples = _sample_examples(docs, labels, class_rows, class_bytes)
        if len({example.toxic for example in examples}) < 2:
            return cls(DictionaryPair.train([], []), 1, (-np.inf, 0.0, 0.0, 0.0))

        savings = [np.empty(0)] * len(examples)
        for fold in range(_FOLDS):
            compute_savings = _train_dictionaries(
                [e for i, e in enumerate(examples) if i % _FOLDS != fold]
            ).comparer()
            savings[fold::_FOLDS] = [
                compute_savings(example.words) for example in examples[fold::_FOLDS]
            ]
        _, coefficients, min_saving = min(
            (
                *_fit_logistic_regression(
                    _extract_features(savings, threshold), examples
                ),
                threshold,
            )
            for threshold in _MIN_SAVING_CANDIDATES
        )
        return cls(_train_dictionaries(examples), min_saving, coefficients)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that `text` is toxic, using all its windows. Requires no shuffle.

        A null or empty text gets the same score as the shortest text with no flagged windows.
        """

        def score_batch(texts: pa.Array) -> np.ndarray:
            compute_savings = self.dictionaries.comparer()
            savings = [
                compute_savings(extract_words(doc_text))
                for doc_text in texts.to_pylist()
            ]
            log_odds = (
                _extract_features(savings, self.min_saving) * self.coefficients
            ).sum(axis=1)
            return _sigmoid(log_odds)

        return apply_text_udf(text, score_batch, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged and with duplicates preserved."""
        return docs.where(self.score("text") < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, class_rows: int, class_bytes: int
) -> list[_Example]:
    doc_labels = runtime.checkpoint(
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    non_toxic_sample, toxic_sample = (
        doc_labels.where(F.col("toxic") == label).orderBy("draw").limit(class_rows)
        for label in (False, True)
    )
    sampled_docs = runtime.checkpoint(
        docs.select("doc_id", empty_if_null("text").alias("text"))
        .join(F.broadcast(non_toxic_sample.union(toxic_sample)), "doc_id")
        .where(F.octet_length("text") <= class_bytes // 8)
        .groupBy("toxic", "draw")
        .agg(F.min("text").alias("text"))
    )
    lengths = sorted(
        sampled_docs.select("draw", "toxic", F.octet_length("text")).collect()
    )

    examples = []
    for label, n_labelled in sorted(doc_labels.groupBy("toxic").count().collect()):
        candidates = [
            (sample_key, length)
            for sample_key, is_toxic, length in lengths
            if is_toxic == label
        ]
        if candidates:
            n_selected = np.cumsum([length for _, length in candidates]).searchsorted(
                class_bytes, "right"
            )
            selected_docs = sampled_docs.where(
                (F.col("toxic") == label)
                & (F.col("draw") <= candidates[n_selected - 1][0])
            )
            tokenized_texts = [
                extract_words(row.text) for row in sorted(selected_docs.collect())
            ]
            weight = (
                n_labelled / min(n_labelled, class_rows) * len(candidates) / n_selected
            )
            examples += [
                _Example(words, label, weight)
                for words in _drop_near_duplicates(tokenized_texts)
            ]
    return examples


def _drop_near_duplicates(tokenized_texts: list[list[str]]) -> list[list[str]]:
    """Remove near-duplicate texts using bottom-k MinHash sketches of their word trigrams.

    Otherwise, many copies of one toxic text would make all its rare words look toxic.
    """
    unique_texts, seen_hashes = [], set()
    for words in tokenized_texts:
        shingles = map(" ".join, zip(words, words[1:], words[2:], strict=False))
        sketch = heapq.nsmallest(
            _SKETCH_SIZE, set(map(zlib.crc32, map(str.encode, shingles)))
        )
        if 2 * len(seen_hashes.intersection(sketch)) <= len(sketch):
            unique_texts.append(words)
            seen_hashes.update(sketch)
    return unique_texts


def _train_dictionaries(examples: Sequence[_Example]) -> DictionaryPair:
    return DictionaryPair.train(
        ordinary=[example.words for example in examples if not example.toxic],
        toxic=[example.words for example in examples if example.toxic],
    )


def _extract_features(savings: Sequence[np.ndarray], min_saving: int) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are an intercept and, log-scaled, the flagged window count, the bytes saved in
    those windows and the total window count. The last is 0 unless a window is flagged; it accounts
    for false positives being more likely in long texts.
    """
    n_flagged = np.array(
        [np.count_nonzero(doc_savings >= min_saving) for doc_savings in savings]
    )
    bytes_saved = np.array(
        [doc_savings[doc_savings >= min_saving].sum() for doc_savings in savings]
    )
    n_windows = np.array([len(doc_savings) for doc_savings in savings])
    return np.column_stack(
        [
            np.ones(len(savings)),
            np.log1p(n_flagged),
            np.log1p(bytes_saved),
            np.log(n_windows) * (n_flagged > 0),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, examples: Sequence[_Example]
) -> tuple[float, tuple[float, ...]]:
    """Fit a weighted logistic regression with Newton's method and return (loss, coefficients)."""
    labels = np.array([example.toxic for example in examples])
    weights = np.array([example.weight for example in examples])
    weights /= weights.mean()
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - labels)) + _RIDGE * coefficients
        hessian = features.T * (weights * predicted * (1 - predicted)) @ features
        coefficients -= np.linalg.solve(
            hessian + _RIDGE * np.eye(len(gradient)), gradient
        )
    margins = np.where(labels, 1, -1) * (features @ coefficients)
    return float(weights @ np.logaddexp(0, -margins)), tuple(coefficients.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
