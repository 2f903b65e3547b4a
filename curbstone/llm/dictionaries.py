"""Compression-based toxicity classification using a pair of zstandard dictionaries.

Toxic texts consist mostly of ordinary words, so dictionaries trained separately on each class
differ mainly by noise, which masks the few discriminative words. Instead, both share a background
dictionary trained on ordinary (non-toxic) text, and the toxic dictionary adds the discriminative
words. Both include those words' benign prefixes, so the toxic dictionary compresses better only
on a full word or its discriminative prefix.

In plain text, matching a short word saves about two bytes, which can be lost to rounding or to a
match across a word boundary. Each input byte is therefore encoded as a two-byte hash of the word
prefix ending there. Two words then match only on their common prefix, and every matching character
adds to the savings.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, takewhile

import numpy as np
import zstandard

_WORD_PATTERN = re.compile(r"[^\W_]+")
# The terminator adds three characters, so a full-word match saves clearly more than a prefix match.
_WORD_END = ".. "
_PAIR_CODES = np.random.RandomState(0).randint(2**32, size=(256, 256), dtype=np.uint32)
_WINDOW_BYTES, _WINDOW_OVERLAP = 256, 32
# zstandard stores barely compressible windows uncompressed, which hides the dictionary's savings.
# This padding ensures that every window is compressed.
_TAIL = b"\x01" * 64
_BACKGROUND_BYTES = 1024
_BACKGROUND_WINDOWS = 4000
_MIN_BACKGROUND_WINDOWS = 50
_MAX_WORDS = 4000
_MAX_WORD_CHARS = 32
_MIN_STEM_CHARS = 3
# Thresholds for a discriminative prefix: minimum count in toxic texts, and minimum ratio of its
# toxic to ordinary frequency.
_MIN_USES, _MIN_RATIO = 3, 15


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the ordinary and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, ordinary: Sequence[list[str]], toxic: Sequence[list[str]]
    ) -> "DictionaryPair":
        """Train on texts tokenized with `extract_words`. Either class may be empty."""
        word_prefixes = _find_discriminative_words(ordinary, toxic)
        benign = {_hash_word_prefixes(prefix[:-1]) for prefix in word_prefixes.values()}
        shared = b"\0".join(
            [bytes(8), *sorted(benign), _train_background_dictionary(ordinary)]
        )
        toxic_only = b"".join(
            _hash_word_prefixes(word + _WORD_END) for word in word_prefixes
        )
        # Keep the shared content at the same offset in both, so other text compresses identically.
        return cls(ordinary=bytes(len(toxic_only)) + shared, toxic=toxic_only + shared)

    def comparer(self) -> Callable[[list[str]], np.ndarray]:
        """Return a function mapping words to the bytes `toxic` saves over `ordinary` per window."""
        compress_ordinary = _build_compressor(self.ordinary).compress
        compress_toxic = _build_compressor(self.toxic).compress

        def compute_savings(words: list[str]) -> np.ndarray:
            padded = (window + _TAIL for window in _iter_windows(words))
            return np.array(
                [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in padded]
            )

        return compute_savings


def extract_words(text: str) -> list[str]:
    """Extract lowercase alphanumeric tokens, so matching ignores case and surrounding symbols."""
    return _WORD_PATTERN.findall(text.lower())


def _hash_word_prefixes(text: str) -> bytes:
    """Encode each byte of `text` as a two-byte hash of the word prefix ending at that byte."""
    symbols = np.frombuffer(f" {text}".encode(), np.uint8)
    codes = _PAIR_CODES[symbols[:-1], symbols[1:]]
    sums = np.cumsum(codes, dtype=codes.dtype)
    word_starts = np.flatnonzero(symbols[:-1] == ord(" "))
    sums -= np.repeat(
        (sums - codes)[word_starts], np.diff(word_starts, append=len(codes))
    )
    # Squaring keeps a hash collision between two words from persisting through a common suffix.
    return (sums * sums >> 16).astype("<u2").tobytes()


def _iter_windows(words: list[str]) -> Iterator[bytes]:
    data = _hash_word_prefixes(_WORD_END.join(words) + _WORD_END)
    starts = range(
        0, max(1, len(data) - _WINDOW_OVERLAP), _WINDOW_BYTES - _WINDOW_OVERLAP
    )
    return (data[start : start + _WINDOW_BYTES] for start in starts)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=19,
        hash_log=18,
        chain_log=18,
        search_log=6,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _train_background_dictionary(texts: Sequence[list[str]]) -> bytes:
    windows = list(
        islice(chain.from_iterable(map(_iter_windows, texts)), _BACKGROUND_WINDOWS)
    )
    if sum(map(len, windows)) < _MIN_BACKGROUND_WINDOWS * _WINDOW_BYTES:
        return b"".join(windows)[:_BACKGROUND_BYTES]
    return zstandard.train_dictionary(_BACKGROUND_BYTES, windows, k=64, d=6).as_bytes()


def _find_discriminative_words(
    ordinary: Sequence[list[str]], toxic: Sequence[list[str]]
) -> dict[str, str]:
    """Map words in toxic texts to their most discriminative prefix, omitting words with none."""
    ordinary_freqs = _document_frequencies(ordinary)
    toxic_freqs = _document_frequencies(toxic)
    if not ordinary_freqs or not toxic_freqs:
        return {}
    toxic_counts = defaultdict(int)
    for word, doc_count in toxic_freqs.items():
        for prefix in _iter_prefixes(word):
            toxic_counts[prefix] += doc_count
    ordinary_counts = {
        prefix: 0 for prefix, count in toxic_counts.items() if count >= _MIN_USES
    }

    def iter_candidates(word: str) -> Iterator[str]:
        return takewhile(ordinary_counts.__contains__, _iter_prefixes(word))

    for word, doc_count in ordinary_freqs.items():
        for prefix in iter_candidates(word):
            ordinary_counts[prefix] += doc_count
    prior = toxic_freqs.total() / (toxic_freqs.total() + ordinary_freqs.total())
    scores = {
        prefix: _likelihood_ratio_statistic(toxic_counts[prefix], n, prior)
        for prefix, n in ordinary_counts.items()
    }
    words_by_prefix = defaultdict(list)
    for word in toxic_freqs:
        if prefix := max(iter_candidates(word), key=scores.get, default=None):
            words_by_prefix[prefix].append(word)

    # Rescore each prefix using only the toxic words not assigned to a higher-scoring prefix. The
    # significance threshold grows with the number of candidates to correct for multiple testing.
    threshold = 2 * math.log(1 + len(scores))
    word_prefixes = {
        word: prefix
        for prefix, words in words_by_prefix.items()
        if _likelihood_ratio_statistic(
            sum(map(toxic_freqs.get, words)), ordinary_counts[prefix], prior
        )
        > threshold
        for word in words
    }
    top_words = sorted(word_prefixes, key=lambda word: (-toxic_freqs[word], word))[
        :_MAX_WORDS
    ]
    return {word: word_prefixes[word] for word in top_words}


def _document_frequencies(texts: Sequence[list[str]]) -> Counter:
    counts = Counter(chain.from_iterable(map(set, texts)))
    return Counter(
        {word: n for word, n in counts.items() if 1 < len(word) <= _MAX_WORD_CHARS}
    )


def _iter_prefixes(word: str) -> Iterator[str]:
    """Yield the prefixes of `word`. The last has a trailing space to mark a full-word match."""
    terminated = f"{word} "
    return (
        terminated[:length] for length in range(_MIN_STEM_CHARS, len(terminated) + 1)
    )


def _likelihood_ratio_statistic(toxic: int, ordinary: int, toxic_prior: float) -> float:
    """Return the G-test statistic against equal rates in both classes, or 0 below `_MIN_RATIO`."""
    if toxic / toxic_prior < _MIN_RATIO * ordinary / (1 - toxic_prior):
        return 0.0
    cells = (toxic, toxic_prior), (ordinary, 1 - toxic_prior)
    return 2 * sum(
        n * math.log(n / (toxic + ordinary) / prior) for n, prior in cells if n
    )
