"""Split batches of texts into words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tidemark.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_to_bytes,
    splitmix64,
    bounds_to_row_indices,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


class Words:
    """The words in a batch of UTF-8 texts, in order.

    Word i is ``data[starts[i]:ends[i]]``, and ``bounds`` holds the word offsets of each text.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, self.text_bounds = flatten_to_bytes(texts)
        if lower:
            data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        self.data = data
        self.in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        self.starts, self.ends = find_true_runs(self.in_word, self.text_bounds)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return bounds_to_row_indices(self.bounds)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return to_binary_column(
            self.data[self.in_word], lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_strings(self.coded.dictionary.to_numpy(zero_copy_only=False))[
            self.coded.indices.to_numpy()
        ]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of each n-gram. N-grams never cross text boundaries."""
        count = max(0, len(self.starts) - n + 1)
        hashes = np.full(count, n, np.uint64)
        for shift in range(n):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[shift : shift + count]
        start_indices = np.flatnonzero(
            self.rows[:count] == self.rows[n - 1 : n - 1 + count]
        )
        return start_indices, splitmix64(hashes[start_indices])
