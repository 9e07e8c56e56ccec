"""Encode batches of texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.documents import split_words

# The word cache is cleared once it exceeds this size, to bound task memory.
MAX_CACHED_WORDS = 600_000

# Letters in the Latin blocks through Extended-A whose lowercase form is a single letter.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_PUNCTUATED_WORDS = " ".join(f"Of{mark}!" for mark in string.punctuation)
_PROBE_TEXT = (
    f"It's  a\tB,\nc1 {_LETTERS} {_LETTERS[::-1]}\r\n\x0b\x0c{_PUNCTUATED_WORDS}"
)


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    Most tokenizers that discard whitespace encode each word independently. For those, each word is encoded once and
    cached, which is several times faster. A probe text determines whether the tokenizer supports this.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordTokenCache(self._tokenizer)
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and the token count of each text."""
        return self._by_word(texts) if self.goes_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_encode_packed(self._tokenizer, text.as_py()) for text in texts]
        ids, offsets = _unpack_ids(pa.array(encoded, pa.large_binary()))
        return ids, np.diff(offsets)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > MAX_CACHED_WORDS:
            self._words.clear()
        vocabulary, word_indices, n_words = split_words(texts)
        encoded = pa.array(
            list(map(self._words.__getitem__, vocabulary)), pa.large_binary()
        )
        ids, offsets = _unpack_ids(encoded.take(word_indices))
        return ids, np.diff(offsets[n_words.cumsum()], prepend=0)


class _WordTokenCache(dict):
    """Maps UTF-8 words to their packed token ids, computed on first access."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.are_letters = frozenset(_LETTERS).issuperset
        self.spelling = {
            ord(letter): _normalize_and_pre_tokenize(tokenizer, letter)
            for letter in _LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stripped = text.rstrip(string.punctuation)
        if not stripped or not self.are_letters(stripped):
            ids = _encode_packed(self.tokenizer, text)
        elif punctuation_length := len(text) - len(stripped):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            # The pre-tokenizer does not split letter-only words, so they can be passed directly to the model.
            ids = array(
                "I", [token.id for token in self.merge(text.translate(self.spelling))]
            ).tobytes()
        self[word] = ids
        return ids


def _normalize_and_pre_tokenize(tokenizer: Tokenizer, letter: str) -> str:
    text = (
        tokenizer.normalizer.normalize_str(letter)
        if tokenizer.normalizer is not None
        else letter
    )
    if tokenizer.pre_tokenizer is None:
        return text
    return "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text))


def _encode_packed(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _unpack_ids(packed: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and element offsets of a newly built (unsliced) array of packed ids."""
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(packed) + 1) // 4
    return np.frombuffer(data_buffer, np.uint32, offsets[-1]), offsets
