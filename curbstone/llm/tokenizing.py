"""Text tokenization using a given vocabulary file."""

import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbstone.errors import ConfigurationError

_CACHED_WORDS = 600_000
# The Latin, Greek and Cyrillic alphabets lie below this code point.
_ALPHABETS_END = 0x500


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


class Encoder:
    """Wraps a tokenizer defined in the JSON format of the ``tokenizers`` library.

    If the tokenizer discards whitespace, words are encoded independently. Each distinct word is
    then encoded once and cached, which produces the same token ids several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype(np.uint16 if self.size <= 2**16 else np.uint32)
        self._word_ids = _WordTokenCache(self._tokenizer, self.id_type)
        probe = " It's 12,\n\ta  b. "
        self._by_word = self._word_ids[probe] == b"".join(
            self._word_ids[w] for w in probe.split()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary-packed `id_type` token ids, without adding special tokens."""
        if not self._by_word:
            encoded_texts = (
                _encode(self._tokenizer, text, self.id_type)
                for text in texts.to_pylist()
            )
            return pa.array(encoded_texts, pa.binary())
        if len(self._word_ids) > _CACHED_WORDS:
            self._word_ids.clear()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([self._word_ids[word] for word in distinct_words], pa.binary())
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one cached `Encoder` per Python worker, so its word cache is reused across tasks."""
    return Encoder(definition)


class _WordTokenCache(dict[str, bytes]):
    """A lazily populated cache of token ids by word.

    Normalisation and pre-tokenization dominate a tokenizer's runtime. For many alphabetic words
    they reduce to a per-character mapping, so those words are mapped and passed directly to the
    model. The tokenizer is probed to determine which letters qualify for this fast path and which
    trailing punctuation it splits off.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = id_type
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            normalized = "".join(self._pre_tokens(letter))
            if self._pre_tokens(f"{letter}a{letter}{letter}") == [
                f"{normalized}a{normalized}{normalized}"
            ]:
                self._spelling[ord(letter)] = normalized
        self._letters = frozenset(map(chr, self._spelling))
        self._marks = "".join(
            char
            for char in string.punctuation
            if self._pre_tokens(f"a{char}") == ["a", char]
        )

    def __missing__(self, word: str) -> bytes:
        stripped = word.rstrip(self._marks)
        if not stripped or not self._letters.issuperset(stripped):
            ids = _encode(self._tokenizer, word, self._id_type)
        elif len(stripped) < len(word):
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            tokens = self._model.tokenize(word.translate(self._spelling))
            ids = array(self._id_type.char, [token.id for token in tokens]).tobytes()
        self[word] = ids
        return ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _encode(tokenizer: Tokenizer, text: str, id_type: np.dtype) -> bytes:
    return array(
        id_type.char, tokenizer.encode(text, add_special_tokens=False).ids
    ).tobytes()
