"""Tokenize batches of texts and locate their sentence boundaries."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm import arrays
from tidemark.llm.words import Words, hash_strings

_REMEMBERED_WORDS = 1 << 21
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
# Used to detect whether a tokenizer encodes whitespace or merges tokens across it.
_PROBE_TEXT = " It's 12  o'clock,\tSir.\nNew York \r\n- 3 4 . . É ́a "


class Tokens(NamedTuple):
    """Flattened token ``ids``, per-text offsets (``bounds``) and each sentence's exclusive end offset in ``ids``."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Wrapper for a ``tokenizers`` tokenizer loaded from JSON. No special tokens are added.

    If the tokenizer discards whitespace and never merges across it, each distinct word is tokenized once and cached.
    This produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, self._separator, *ids_per_word = self._ids(
            [_PROBE_TEXT, _SEPARATOR, *_PROBE_TEXT.split()]
        )
        self._by_word = (
            probe_ids == list(chain.from_iterable(ids_per_word))
            and len(self._separator) == 1
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize valid UTF-8 texts. Sentences end at a word-final ``.``, ``!`` or ``?``, or at a line break."""
        words = Words(texts)
        ids, bounds, word_ends = (
            self._encode_words(words)
            if self._by_word
            else self._encode_texts(texts, words)
        )
        next_bytes = np.append(words.data, np.uint8(0))[words.ends]
        is_sentence_end = np.isin(words.data[words.ends - 1], list(b".!?")) | np.isin(
            next_bytes, list(b"\r\n")
        )
        return Tokens(ids, bounds, word_ends[is_sentence_end])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_texts(
        self, texts: pa.Array, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        char_offsets = np.append(
            np.flatnonzero(words.data & 0xC0 != 0x80), len(words.data)
        )
        ids, token_ends = [], []
        for text, start in zip(
            texts.cast(pa.string()).to_pylist(),
            np.searchsorted(char_offsets, words.text_bounds),
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            token_ends.append(
                char_offsets[
                    start + np.array([end for _, end in encoding.offsets], np.int64)
                ]
            )
        word_ends = np.searchsorted(
            np.concatenate(token_ends), words.ends, side="right"
        )
        return (
            np.concatenate(ids),
            arrays.lengths_to_bounds([len(text_ids) for text_ids in ids]),
            word_ends,
        )

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = self._entries(words.coded.dictionary)
        codes = words.coded.indices.to_numpy()
        starts = self._bounds[entries][codes]
        ends = self._bounds[entries + 1][codes]
        word_bounds = arrays.lengths_to_bounds(ends - starts)
        return (
            self._known_ids[arrays.concat_ranges(starts, ends - starts)],
            word_bounds[words.bounds],
            word_bounds[1:],
        )

    def _forget(self) -> None:
        """Reset the cache to entry 0, an empty-word sentinel that keeps every lookup in bounds."""
        self._words, self._known_ids, self._bounds = (
            pa.array([b""]),
            np.empty(0, np.uint32),
            np.zeros(2, np.int64),
        )
        self._hashes, self._hashed_entries = np.array(
            [2**64 - 1], np.uint64
        ), np.zeros(1, np.int32)

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any words that are not cached yet."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        hashes = hash_strings(vocabulary.to_numpy(zero_copy_only=False))
        order = arrays.argsort_hashes(hashes)
        hashes = hashes[order]
        vocabulary = vocabulary.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        cache_idx = self._hashed_entries[positions]

        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_idx), vocabulary).to_numpy(
                zero_copy_only=False
            )
        )
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._hashed_entries = np.insert(
            self._hashed_entries, positions[misses], cache_idx[misses]
        )

        entries = np.empty_like(cache_idx)
        entries[order] = cache_idx
        return entries

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache words in separator-joined batches, or one by one if any word yields the separator id."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids = [self._known_ids]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL].tolist()
            batch_ids = np.array(
                self._ids([f" {_SEPARATOR} ".join([*batch, ""])])[0], np.uint32
            )
            separator_positions = np.flatnonzero(batch_ids == self._separator[0])
            if len(separator_positions) == len(batch):
                ids.append(np.delete(batch_ids, separator_positions))
                lengths.append(np.diff(separator_positions, prepend=-1) - 1)
            else:
                ids_per_word = self._ids(batch)
                ids.append(np.fromiter(chain.from_iterable(ids_per_word), np.uint32))
                lengths.append([len(word_ids) for word_ids in ids_per_word])
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(lengths))]
        )
        self._words, self._known_ids = pa.concat_arrays(
            [self._words, words]
        ), np.concatenate(ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
