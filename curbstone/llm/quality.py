"""Document quality scoring with weak supervision.

Each rule is a labelling function that votes good or bad, or abstains. No ground-truth labels are
needed: expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement
between rules (Dawid and Skene, 1979). Documents are scored by their posterior probability of
being good, so failing a single unreliable rule does not filter a document out.

All text processing runs in Spark SQL. Only vote pattern counts are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import array_sum, evaluate_once, let
from curbstone.llm.documents import WORD_PATTERN, empty_if_null, words

GOOD, ABSTAIN, BAD = 1, 0, -1

_WINDOW_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
# At most 3 ** _MAX_RULES vote patterns are collected to the driver.
_MAX_RULES = 12
# Priors and their weight as a pseudo-count of documents. They assume that most documents are
# good, good documents rarely fail a rule, and bad documents fail only some rules.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.9
_PRIOR_ON_BAD = 0.5
_PRIOR_TEXTS = 10
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class VotingRule:
    """A pair of SQL predicates over `text_signals`. The rule abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to `GOOD`, `BAD` or `ABSTAIN`."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    VotingRule("length", good="n_words >= 50", bad="n_words < 20"),
    VotingRule(
        "word_length",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    VotingRule(
        "symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"
    ),
    VotingRule(
        "letters",
        good="n_letters > 0.9 * word_chars",
        bad="n_letters < 0.8 * word_chars",
    ),
    VotingRule(
        "capitals",
        good="n_capitals < 0.1 * n_letters",
        bad="n_capitals > 0.4 * n_letters",
    ),
    VotingRule(
        "function_words",
        good="n_function_words > 0.12 * n_words",
        bad="n_words >= 30 AND n_function_words < 0.06 * n_words",
    ),
    VotingRule(
        "vocabulary",
        good="n_distinct_words > pow(n_words, 0.8)",
        bad="n_distinct_words < pow(n_words, 0.7)",
    ),
    VotingRule(
        "repeated_lines",
        good="n_lines > 1 AND n_dup_lines < 0.1 * n_lines",
        bad="n_dup_lines > 0.3 * n_lines",
    ),
    VotingRule(
        "repeated_phrases",
        good="n_repeat_words < 0.05 * n_words",
        bad="n_repeat_words > 0.15 * n_words",
    ),
    VotingRule(
        "finished_lines",
        good="n_finished_lines > 0.95 * n_lines",
        bad="n_finished_lines < 0.6 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rules: int
    ) -> "LabelModel":
        """Fit the model with EM, given the document count for each vote pattern."""
        model = cls(
            _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * rules, (_PRIOR_ON_BAD,) * rules
        )
        for _ in range(_MAX_ITERATIONS):
            good_counts = {
                votes: pattern_counts[votes] * model.posterior(votes)
                for votes in sorted(pattern_counts)
            }
            bad_counts = {
                votes: pattern_counts[votes] - n_good
                for votes, n_good in good_counts.items()
            }
            previous, model = model, cls(
                _smoothed_ratio(
                    sum(good_counts.values()),
                    sum(pattern_counts.values()),
                    _PRIOR_GOOD_SHARE,
                ),
                tuple(
                    _estimate_accuracy(good_counts, rule_idx, GOOD, _PRIOR_ON_GOOD)
                    for rule_idx in range(rules)
                ),
                tuple(
                    _estimate_accuracy(bad_counts, rule_idx, BAD, _PRIOR_ON_BAD)
                    for rule_idx in range(rules)
                ),
            )
            if math.dist(previous._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document is good, given its `votes`."""
        odds = math.prod(
            map(self._odds_factor, range(len(votes)), votes), start=self._prior_odds()
        )
        return odds / (1 + odds)

    def probability(self, votes: Column) -> Column:
        """Compute `posterior` as a Spark expression over a column of vote arrays."""
        odds = F.lit(self._prior_odds())
        for rule_idx in range(len(self.on_good)):
            likelihood_ratios = F.lit(
                [self._odds_factor(rule_idx, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            odds *= likelihood_ratios[votes[rule_idx] - BAD]
        return odds / (1 + odds)

    def _prior_odds(self) -> float:
        return self.good_share / (1 - self.good_share)

    def _odds_factor(self, rule_idx: int, vote: int) -> float:
        sensitivity = self.on_good[rule_idx]
        specificity = self.on_bad[rule_idx]
        # Ignore rules that are no better than chance, to prevent good/bad label switching.
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 1.0
        return (
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.on_good, *self.on_bad


def score_quality(
    docs: DataFrame, rules: Sequence[VotingRule] = PROSE_RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all of `docs`, and return the scored rows and the model.

    The output has the `text_signals` columns, ``base_failed``, ``kept``, the rules' ``votes`` and
    the ``quality`` probability. A document fails the base filter if it has fewer than 10 words or
    more than 20% of its words are in repeated n-grams. ``kept`` is true if it passes that filter
    and its quality is at least `threshold`.

    Null and empty texts have no words and fail. Long texts are not truncated. Every row is scored,
    even if its ``doc_id`` is null or duplicated; other columns are ignored. For empty input the
    model equals the prior.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    signals = runtime.materialize(text_signals(docs))
    votes = F.array(*(rule.vote() for rule in rules))
    pattern_counts = signals.groupBy(votes.alias("votes")).count().collect()
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )

    n_words = F.col("n_words")
    quality = F.col("quality")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * n_words
    )
    scored_docs = (
        signals.withColumns({"base_failed": base_failed, "votes": votes})
        .withColumn("quality", model.probability(F.col("votes")))
        .withColumn("kept", ~F.col("base_failed") & (quality >= threshold))
    )
    return scored_docs, model


def text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the text statistics used by the rules, without a shuffle."""
    text = F.col("text")
    word_array = F.col("words")
    lines = F.col("lines")
    tokenized_docs = docs.select("doc_id", empty_if_null("text").alias("text")).select(
        "*",
        evaluate_once(
            words=words(text),
            lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        ),
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    word_chars = F.length(F.array_join(word_array, ""))
    counts = {
        "n_words": F.size(word_array),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(word_array),
        "n_distinct_words": F.size(F.array_distinct(word_array)),
        "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        # In most languages articles, pronouns and prepositions are the short uncapitalised words.
        "n_function_words": count_matches(r"\s[\p{Ll}\p{Lo}\p{M}]{1,3}(?=\s)"),
        "n_lines": F.size(lines),
        "n_finished_lines": count_matches(r"(?m)[.!?…。！？][\p{Pf}\p{Pe}\x22']*\h*$"),
    }
    return tokenized_docs.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _count_words_in_repeated_windows(word_array: Column) -> Column:
    """Count the words covered by n-grams that occur more than once; O(n log n) for n words."""
    n_ngrams = F.size(word_array) - _WINDOW_WORDS + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [word_array[start + offset] for offset in range(_WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, idx + offset)["text"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def get_non_overlapping_length(start: Column, idx: Column) -> Column:
            return F.least(
                F.get(duplicate_starts, idx + 1) - start, F.lit(_WINDOW_WORDS)
            )

        return array_sum(F.transform(duplicate_starts, get_non_overlapping_length))

    # Fast path: if all hashes are distinct, no n-gram repeats, so most documents skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(let(let(sorted_ngrams, find_duplicate_starts), count_covered_words))
    )


def _estimate_accuracy(
    pattern_counts: Mapping[tuple[int, ...], float],
    rule_idx: int,
    label: int,
    prior: float,
) -> float:
    n_correct = sum(
        count for votes, count in pattern_counts.items() if votes[rule_idx] == label
    )
    n_votes = sum(
        count for votes, count in pattern_counts.items() if votes[rule_idx] != ABSTAIN
    )
    return _smoothed_ratio(n_correct, n_votes, prior)


def _smoothed_ratio(numerator: float, denominator: float, prior: float) -> float:
    return (numerator + _PRIOR_TEXTS * prior) / (denominator + _PRIOR_TEXTS)
