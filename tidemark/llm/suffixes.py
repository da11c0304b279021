"""Longest previous factor (LPF) computation from a suffix array.

See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications", 2008.
"""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """A suffix array in byte order over truncated suffixes, given as the rows of the matrix ``prefixes``.

    ``lengths`` holds the unpadded length of each row, and ``positions`` each suffix's position in the corpus.
    ``order`` is the suffix array, with ties broken by position. ``lcp[r]`` is the length of the longest common
    prefix (LCP) of the suffixes at ranks r - 1 and r.
    """

    def __init__(
        self, prefixes: np.ndarray, lengths: np.ndarray, positions: np.ndarray
    ):
        width = prefixes.shape[1]
        by_position = np.argsort(positions, kind="stable")
        self.order = by_position[
            np.argsort(prefixes[by_position].view(f"S{width}").ravel(), kind="stable")
        ]
        self.positions, self.lengths = positions[self.order], lengths[self.order]

        sorted_prefixes = prefixes[self.order]
        mismatches = np.ones((len(sorted_prefixes), width + 1), bool)
        np.not_equal(
            sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :width]
        )
        self.lcp = np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths, np.roll(self.lengths, 1)),
        )

    def longest_previous_factors(self) -> np.ndarray:
        """Return the length of each suffix's longest match at a smaller position, in input order.

        The LCP never grows with distance in suffix order, so the best match is at the previous or next rank with a
        smaller position. Only the first of a run of equal suffixes is searched, to avoid scanning copies one by one.
        """
        is_first = ~self._equals_previous()
        positions = self.positions[is_first]
        lcp = self.lcp[is_first]
        run_ids = np.cumsum(is_first) - 1
        prev_lcp = _lcp_with_previous_smaller(positions, lcp)
        next_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])[
            ::-1
        ]
        lpf = np.empty_like(self.lcp)
        first_lpf = np.maximum(prev_lcp, next_lcp)[run_ids]
        lpf[self.order] = np.where(
            self.positions > positions[run_ids], self.lengths, first_lpf
        )
        return lpf

    def first_twins(self) -> np.ndarray:
        """Return the index of each suffix's canonical copy, in input order.

        The canonical copy is the first in a run of adjacent ranks with the same bytes and position.
        """
        is_copy = self._equals_previous() & (
            self.positions == np.roll(self.positions, 1)
        )
        canonical_indices = np.empty_like(self.order)
        canonical_indices[self.order] = self.order[~is_copy][np.cumsum(~is_copy) - 1]
        return canonical_indices

    def _equals_previous(self) -> np.ndarray:
        is_equal = self.lcp == np.maximum(self.lengths, np.roll(self.lengths, 1))
        is_equal[:1] = False
        return is_equal


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each rank's LCP with the nearest earlier rank that has a smaller position, or 0 if there is none.

    Uses vectorized pointer jumping: all ranks advance at once, skipping whatever their target has already skipped.
    """
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        targets = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[targets]
        )
        pointers[active] = pointers[targets]
        active = active[match_lengths[active] > 0]
    return match_lengths
