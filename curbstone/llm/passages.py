"""Deduplicate passages across a corpus using a sliding window of sentences.

Each span of consecutive sentences is hashed, and a single aggregation finds the first occurrence
of each hash. First occurrences are joined back to their documents, and a sentence is removed if any
span covering it is a duplicate. Unpunctuated text, such as a transcript or a menu, is first split
into short pseudo-sentences by content-defined chunking.

The aggregation combines map-side before the shuffle, and the join key is the document. Frequent
passages therefore cause no skew, even if they occur in a third of all documents.
"""

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.llm.batches import byte_lengths, map_slices, apply_text_udf
from curbstone.llm.documents import document_key

# Match a newline or full-width terminator, or else terminal punctuation followed by optional
# closing quotes or brackets and then whitespace or the end of the text.
_TERMINATOR_PATTERN = r"""[\n。！？.!?…](?:(?<=[\n。！？])\s*|["'”’»)\]]*(?:\s+|\Z))"""
# Merge consecutive terminators so every sentence has a word, which bounds the sentences per span.
_SENTENCE_END_PATTERN = re.compile(
    f"({_TERMINATOR_PATTERN}(?:{_TERMINATOR_PATTERN})*+)"
)
_WORD_SEPARATOR_PATTERN = re.compile(r"(\s(?<=\S\s)\s*+)(?=\S)")
# Splitting at least this often ensures that any 51 consecutive words contain a span under the
# default rule, regardless of the surrounding text.
_CLAUSE_WORDS = 8

_RESULT_SCHEMA = """
    doc_id bigint, text string, n_sentences bigint, removed_sentences bigint, removed_chars bigint
"""


@dataclass(frozen=True)
class SpanRule:
    """Configuration for grouping text into spans of `sentences` consecutive sentences.

    Short sentences can match by chance, so a span is extended until it has `min_words`. Long ones
    are unlikely to, so a span ends early once it has `enough_words`. Span comparison ignores case,
    whitespace and sentence terminators. Sentences longer than `run_on_words` are split into short
    clauses so that duplicate passages within them can be detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    run_on_words: int = 50

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.run_on_words < 1:
            raise ValueError("run_on_words must be positive")

    def spans(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return the [start, end) bounds of the shortest spans starting or ending at each sentence."""
        offsets = [0, *accumulate(word_counts)]
        count = len(word_counts)
        span_size = self.sentences
        min_words = self.min_words
        enough_words = self.enough_words
        spans, start = [], 0
        # For each end, emit every span it newly completes. If none, reuse the latest valid start.
        for end in range(1, count + 1):
            initial_start, end_offset = start, offsets[end]
            while end_offset - offsets[start] >= (
                min_words if end - start >= span_size else enough_words
            ):
                spans.append((start, end))
                start += 1
            if start == initial_start > 0:
                spans.append((start - 1, end))
        return spans


def deduplicate_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each document's ``doc_id`` and deduplicated ``text``, with removal counts.

    The first occurrence of a span is chosen by smallest ``doc_id`` (nulls last), then by earliest
    position. A hash breaks ties between different texts with the same id. Duplicates within a
    document are also removed. The remaining text is preserved exactly.

    Null texts and texts too short for a span are unchanged, and a full duplicate becomes empty.
    Long texts are not truncated. Rows with the same id and text are treated as one document and
    returned once. Other columns are ignored, and empty input returns no rows.
    """

    def hash_spans(texts: pa.Array) -> list[list[bytes]]:
        return [_span_hashes(text, rule) for text in texts.to_pylist()]

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        rows = zip(batch["text"].to_pylist(), batch["firsts"].to_pylist(), strict=True)
        results = [
            _remove_duplicate_spans(text, set(indices or ()), rule)
            for text, indices in rows
        ]
        return [batch["doc_id"], *map(list, zip(*results, strict=True))]

    keyed_df = docs.select(document_key().alias("key"), "doc_id", "text")
    hashes = apply_text_udf("text", hash_spans, "array<binary>")
    first_occurrences_df = (
        keyed_df.select("key", F.posexplode(hashes).alias("span", "hash"))
        .groupBy("hash")
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.span").alias("firsts"))
    )
    joined_df = (
        keyed_df.dropDuplicates(["key"])
        .join(first_occurrences_df, "key", "left")
        .drop("key")
    )
    return map_slices(
        joined_df,
        deduplicate_batch,
        _RESULT_SCHEMA,
        row_bytes=lambda batch: byte_lengths(batch["text"]),
    )


def _split_sentences(text: str, rule: SpanRule) -> tuple[list[str], list[str]]:
    """Split `text` into parallel lists of sentences and their trailing delimiters."""
    segments = _SENTENCE_END_PATTERN.split(text)
    segments = [*segments, ""] if segments[-1] else segments[:-1]
    parts = []
    cursor = 0
    max_words = rule.run_on_words
    for i in [
        i for i in range(0, len(segments), 2) if len(segments[i]) > 2 * max_words
    ]:
        if len(segments[i].split()) > max_words:
            parts += segments[cursor:i] + _split_clauses(segments[i])
            cursor = i + 1
    parts += segments[cursor:]
    return parts[::2], parts[1::2]


def _split_clauses(sentence: str) -> list[str]:
    """Split a sentence into short clauses, alternating with the whitespace between them.

    Each sliding window of word boundaries is split at the boundary with the lowest bigram hash
    (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so a passage is split the same way wherever
    it occurs. A run of one repeated word, where all hashes tie, is split at fixed intervals.
    """
    parts = _WORD_SEPARATOR_PATTERN.split(sentence)
    bigrams = map(" ".join, pairwise(sentence.lower().split()))
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, bigrams), np.uint32)
    min_offsets = sliding_window_view(hashes, min(_CLAUSE_WORDS, len(hashes))).argmin(
        axis=1
    )
    clauses, start = [], 0
    for gap in dict.fromkeys((min_offsets + np.arange(len(min_offsets))).tolist()):
        if (
            not gap
            or hashes[gap] != hashes[gap - 1]
            or gap + 1 - start >= _CLAUSE_WORDS
        ):
            clauses += "".join(parts[2 * start : 2 * gap + 1]), parts[2 * gap + 1]
            start = gap + 1
    return [*clauses, "".join(parts[2 * start :])]


def _span_hashes(text: str, rule: SpanRule) -> list[bytes]:
    sentence_words = [
        sentence.lower().split() for sentence in _split_sentences(text, rule)[0]
    ]
    normalized = [" ".join(words).encode() for words in sentence_words]
    return [
        xxhash.xxh3_128_digest(b"\n".join(normalized[start:end]))
        for start, end in rule.spans([len(words) for words in sentence_words])
    ]


def _remove_duplicate_spans(
    text: str | None, first_occurrences: set[int], rule: SpanRule
) -> tuple[str | None, int, int, int]:
    sentences, delimiters = _split_sentences(text or "", rule)
    removed = set()
    for span_idx, span in enumerate(
        rule.spans([len(sentence.split()) for sentence in sentences])
    ):
        if span_idx not in first_occurrences:
            removed.update(range(*span))
    if not removed:
        return text, len(sentences), 0, 0
    deduplicated = "".join(
        sentences[i] + delimiters[i] for i in range(len(sentences)) if i not in removed
    )
    return deduplicated, len(sentences), len(removed), len(text) - len(deduplicated)
