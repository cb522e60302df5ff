"""Tokenize large volumes of text by encoding each distinct word once and caching its token ids."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from doseflow.llm.arrays import to_byte_buffer, split_words

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_MAX_TEXTS_PER_BATCH = 4096
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = " It's  one,\tTWO\n\n3 4 \r\nÜbergröße!? wordsÉtéYxz. "


def _fast_to_pylist(values: pa.Array) -> list:
    """Like `to_pylist`, but several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes text to token ids, without special tokens, using a JSON tokenizer `definition`.

    Nearly all uncached words are letters followed by punctuation. Normalizing such a word costs
    more than encoding it, so normalization is precomputed per letter. A probe text verifies that
    the tokenizer supports both per-word encoding and per-letter normalization. If it does not, for
    example because it encodes whitespace, the encoder falls back to tokenizing whole texts.

    Words are cached in Arrow arrays, which use a fraction of the memory of Python objects.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        letters = filter(_PLAIN_WORD_PATTERN.match, map(chr, range(256)))
        self._spellings = {ord(letter): self._prepared(letter) for letter in letters}
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        probe_ids = self._encode_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        self._by_word = [b"".join(probe_ids)] == self._encode([_PROBE_TEXT])

    def _prepared(self, letter: str) -> str:
        """Return `letter` after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        if not pre_tokenizer:
            return normalized
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _MAX_TEXTS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _MAX_TEXTS_PER_BATCH], add_special_tokens=False
            )
        ]

    def _learn(self, word: str, ids_by_word: dict[str, bytes | None]) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            (ids,) = self._encode([word])
        elif match[2]:
            ids = b"".join(
                [
                    ids_by_word.get(part) or self._learn(part, ids_by_word)
                    for part in match.groups()
                ]
            )
        else:
            tokens = self._tokenize(word.translate(self._spellings))
            ids = b"".join(
                [token.id.to_bytes(ID_TYPE.itemsize, "little") for token in tokens]
            )
        ids_by_word[word] = ids
        return ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the cached token ids of each word, or null on a cache miss.

        Avoids building a hash table over the entire cache.
        """
        is_requested = pc.is_in(self._words, words)
        return self._ids.filter(is_requested).take(
            pc.index_in(words, self._words.filter(is_requested))
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        is_cacheable = pc.less_equal(pc.utf8_length(words), _MAX_CACHED_WORD_LENGTH)
        self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cached_ids = self._recall(words)
        is_new = cached_ids.is_null()
        new_words = words.filter(is_new)
        stripped_words = pc.ascii_rtrim(new_words, _PUNCTUATION)
        ids_by_word = dict(
            zip(
                _fast_to_pylist(stripped_words),
                _fast_to_pylist(self._recall(stripped_words)),
            )
        )
        new_ids = [
            ids_by_word.get(word) or self._learn(word, ids_by_word)
            for word in _fast_to_pylist(new_words)
        ]
        new_ids = pa.array(new_ids, pa.large_binary())
        encoded = pc.replace_with_mask(cached_ids, is_new, new_ids)
        self._remember(new_words, new_ids)
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
            self._remember(words, encoded)
        return encoded

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._by_word:
            words = split_words(texts)
            data, offsets = to_byte_buffer(
                self._encode_words(words.vocabulary).take(words.ids)
            )
            offsets = offsets[words.offsets]
        else:
            data, offsets = to_byte_buffer(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


@cache
def encoder_of(definition: str) -> WordEncoder:
    """Return the per-worker encoder for a tokenizer, so the worker's tasks share its word cache."""
    return WordEncoder(definition)
