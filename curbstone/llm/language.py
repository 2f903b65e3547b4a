"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent character n-grams. A document is assigned the language whose
profile has the smallest out-of-place distance to its own: the sum of rank differences over the
document's n-grams, with a fixed penalty for each n-gram missing from the language profile.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.columns import ColumnOrName
from curbstone.llm.batches import (
    byte_lengths,
    map_slices,
    apply_text_udf,
    expand_run_lengths,
)

UNDETERMINED_LANGUAGE = "und"

_SPACE = ord(" ")
# N-grams are encoded as integers in this base: exact up to three characters, a 64-bit hash beyond.
_BASE = sys.maxunicode + 2
# Process long texts in blocks of this many characters to bound task memory.
_BLOCK_CHARS = 2**19
# Together with the profile size, this bounds the data collected to the driver and sent to tasks.
_MAX_LANGUAGES = 1000
_SHARDS = 32


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles where ``grams[i]`` has rank ``ranks[i]`` in ``languages[owners[i]]``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    longest_gram: int
    size: int

    @classmethod
    def learn(
        cls, docs: DataFrame, longest_gram: int = 4, size: int = 1000
    ) -> "LanguageProfiles":
        """Build a profile of the top `size` n-grams for each ``lang``, using all of `docs`.

        Rows with a null ``lang`` or no letters in ``text`` are skipped. Duplicate rows count once
        per occurrence, ties are broken deterministically, and other columns are ignored.
        """
        counts_df = map_slices(
            docs.select("lang", "text").dropna(),
            partial(_count_ngrams_by_language, longest_gram),
            "lang string, gram bigint, count bigint",
            row_bytes=lambda batch: byte_lengths(batch["text"]),
        )
        top_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        # Rank within shards first so that no single task sorts all of a language's n-grams.
        for keys in (["lang", F.pmod(F.xxhash64("gram"), F.lit(_SHARDS))], ["lang"]):
            rank = F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.desc("count"), "gram")
            )
            top_df = top_df.withColumn("rank", rank).where(F.col("rank") <= size)
        ranked_grams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
        top_df = top_df.groupBy("lang").agg(ranked_grams.alias("grams"))
        profiles = dict(top_df.orderBy("lang").limit(_MAX_LANGUAGES + 1).collect())
        if len(profiles) > _MAX_LANGUAGES:
            raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
        grams = np.array(
            [gram for profile in profiles.values() for gram in profile], np.int64
        )
        lang_ids, ranks = expand_run_lengths(
            np.array(list(map(len, profiles.values())), np.int64)
        )
        order = np.argsort(grams, kind="stable")
        return cls(
            tuple(profiles),
            grams[order],
            lang_ids[order],
            ranks[order],
            longest_gram,
            size,
        )

    def identify(self, text: ColumnOrName, document_size: int = 300) -> Column:
        """Identify the language of `text` from its top `document_size` n-grams.

        Returns a struct of ``lang`` and ``score``, the relative distance margin over the runner-up,
        from 0 to 1. Ties are broken by language name, and long texts are not truncated. Returns
        `UNDETERMINED_LANGUAGE` with a score of 0 if the text is null or has no letters, or if
        there are no profiles.
        """
        return apply_text_udf(
            text,
            lambda texts: [
                self._nearest(doc, document_size) for doc in texts.to_pylist()
            ],
            "struct<lang: string, score: double>",
        )

    def _nearest(self, text: str, document_size: int) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED_LANGUAGE, 0.0
        grams, counts = _count_ngrams(text, self.longest_gram)
        profile = grams[np.argsort(-counts, kind="stable")[:document_size]]
        starts = self.grams.searchsorted(profile)
        doc_ranks, offsets = expand_run_lengths(
            self.grams.searchsorted(profile, "right") - starts
        )
        matches = starts[doc_ranks] + offsets

        penalty = max(self.size, document_size)
        max_distance = penalty * len(profile)
        scores = penalty - np.abs(self.ranks[matches] - doc_ranks)
        distances = max_distance - np.bincount(
            self.owners[matches], scores, len(self.languages)
        )
        best, second = np.sort(np.append(distances, max_distance))[:2]
        return self.languages[distances.argmin()], (
            float(1 - best / second) if second else 0.0
        )


def _count_ngrams_by_language(longest_gram: int, batch: pa.RecordBatch) -> list:
    texts_by_lang = defaultdict(list)
    for lang, text in zip(
        batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        texts_by_lang[lang].append(text if _has_letter(text) else "")
    gram_counts = [
        _count_ngrams(" ".join(texts), longest_gram) for texts in texts_by_lang.values()
    ]
    grams, counts = zip(*gram_counts, strict=True)
    lang_ids, _ = expand_run_lengths(
        np.array([len(lang_grams) for lang_grams in grams])
    )
    return [
        pa.array(list(texts_by_lang)).take(lang_ids),
        np.concatenate(grams),
        np.concatenate(counts),
    ]


def _count_ngrams(text: str, longest_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the space-padded words in `text`, with their counts."""
    padded = f" {text} "
    grams, counts = _count_block_ngrams(
        padded[: _BLOCK_CHARS + longest_gram], longest_gram
    )
    for start in range(_BLOCK_CHARS, len(padded), _BLOCK_CHARS):
        block = _count_block_ngrams(
            padded[start : start + _BLOCK_CHARS + longest_gram], longest_gram
        )
        grams, inverse = np.unique(np.append(grams, block[0]), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, block[1])).astype(np.int64)
    return grams, counts


def _count_block_ngrams(text: str, longest_gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first `_BLOCK_CHARS` characters."""
    symbols = _build_normalization_table()[
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    in_word = symbols != _SPACE
    grams = symbols
    is_valid = in_word
    valid_grams = []
    for length in range(1, longest_gram + 1):
        if length > 1:
            grams = grams[:-1] * _BASE + symbols[length - 1 :]
            # Spaces are allowed only at the start or end of an n-gram.
            inner_in_word = in_word[length - 2 : -1]
            is_valid = (
                inner_in_word | in_word[1:]
                if length == 2
                else inner_in_word & is_valid[:-1]
            )
        valid_grams.append(grams[:_BLOCK_CHARS][is_valid[:_BLOCK_CHARS]])
    return np.unique(np.concatenate(valid_grams), return_counts=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def _build_normalization_table() -> np.ndarray:
    """Map letter and combining-mark code points to lowercase, and all others to a space."""
    symbols = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(symbols, np.int32)
