"""Vectorized lower bounds on the edit distances between a query tile and a target tile of texts.

Characters and segments are hashed. A collision can only lower a bound, so there are no false negatives.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator, Sequence

import numpy as np

# Number of texts searched in parallel, one per bit of a machine word.
_STRIP_SIZE = 64
# Number of target texts that share the same candidate rows and search windows.
_PANEL = 512
# Edit budgets at which the segment width increases, since shorter segments would match by chance.
_WIDTH_THRESHOLDS = (3, 7, 16)
# Edit budgets at which segments start to overlap: first at half-width offsets, then at every position.
_DENSITY_THRESHOLDS = (135, 200)
# K-means settings for clustering texts by character frequency: maximum clusters, texts per cluster and iterations.
_KINDS, _KIND_TEXTS, _KIND_ROUNDS = 6, 512, 5
# Extra hash bits beyond what a window needs, which keep the collision rate under 1%.
_SPARE_BITS = 7

_ALL_BITS = ~np.uint64(0)
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class Tile:
    """Texts encoded as rows of character ``codes`` and hashed ``grams``, with midpoints aligned to within ``step``.

    Positions without a full n-gram hold the sentinel ``blank``: 0 always matches, and 1 is never looked up.
    """

    def __init__(
        self, texts: Sequence[str], width: int, step: int, hash_bits: int, blank: int
    ):
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self.starts = (self.lengths.max() - self.lengths) // (2 * step) * step
        self.ends, size = self.starts + self.lengths, int(self.lengths.max()) + 1
        self.codes = np.empty((len(texts), size), np.uint8)
        self.grams = np.empty((len(texts), size), np.min_scalar_type(2**hash_bits - 1))
        counts = np.empty((len(texts), 256), np.min_scalar_type(size))
        for start in range(0, len(texts), _STRIP_SIZE):
            batch = slice(start, start + _STRIP_SIZE)
            texts_and_ends = zip(texts[batch], self.ends[batch].tolist())
            padded = "".join(
                [
                    text.rjust(end, "\0").ljust(size + width, "\0")
                    for text, end in texts_and_ends
                ]
            )
            code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(
                -1, size + width
            )
            hashes = code_points[:, :size] * np.uint32(0x9E3779B1)
            for offset in range(1, width):
                hashes += code_points[:, offset : offset + size]
                hashes *= np.uint32(0x9E3779B1)
            self.codes[batch], self.grams[batch] = code_points[:, :size], np.maximum(
                hashes >> 32 - hash_bits, 2
            )
            bins = self.codes[batch] + 256 * np.arange(len(code_points))[:, None]
            counts[batch] = np.bincount(
                bins.ravel(), minlength=256 * len(code_points)
            ).reshape(-1, 256)
        counts[:, 0] -= (size - self.lengths).astype(counts.dtype)
        self.alphabet = np.flatnonzero(counts.max(axis=0))
        self.counts = counts.take(self.alphabet, axis=1).astype(float)
        self.kinds, self.profiles = _fit_kmeans(
            (self.counts / self.lengths.clip(min=1)[:, None]).astype(np.float32)
        )

        head = self.starts.max()
        tail = max(0, self.ends.min() - width)
        self.grams[:, :head][np.arange(head) < self.starts[:, None]] = blank
        self.grams[:, tail:][np.arange(tail, size) > self.ends[:, None] - width] = blank


def _fit_kmeans(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-means labels and centroids. Poor clustering affects run time but not recall."""
    num_clusters = int(np.clip(len(frequencies) // _KIND_TEXTS, 1, _KINDS))
    centroids = frequencies[np.arange(num_clusters) * len(frequencies) // num_clusters]
    for _ in range(_KIND_ROUNDS):
        labels = (frequencies @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(
            axis=1
        )
        membership = (labels == np.arange(num_clusters)[:, None]).astype(
            frequencies.dtype
        )
        centroids = (
            membership @ frequencies / membership.sum(axis=1, keepdims=True).clip(min=1)
        )
    return labels, centroids


class CandidateFilter:
    """Searches target tiles for candidates that may be within the ``edits`` budget of each query in ``texts``."""

    def __init__(self, texts: Sequence[str], edits: np.ndarray):
        max_length = max(map(len, texts))
        max_edits = max(1, int(edits.max()))
        self.edits = edits
        self.bits = min(max(max_edits.bit_length() + _SPARE_BITS, 12), 20)
        self.width = int(
            np.clip(
                round(
                    max_length
                    / max_edits
                    * (1 + bisect(_WIDTH_THRESHOLDS, max_edits))
                    / 5
                ),
                1,
                8,
            )
        )
        self.step = (self.width, math.gcd(self.width, self.width // 2), 1)[
            bisect(_DENSITY_THRESHOLDS, max_edits)
        ]
        self.ours = Tile(texts, self.width, self.step, self.bits, blank=0)
        self.segments = self.ours.grams[:, :: self.step].T.copy()

    def tile(self, texts: Sequence[str]) -> Tile:
        """Encode ``texts`` as a target tile."""
        return Tile(texts, self.width, 1, self.bits, blank=1)

    def panels(self, target: Tile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(rows, panel)``: the query rows that pass the character count filter for a batch of similar targets.

        An edit removes at most one character from any character set. The set used is the characters more frequent in
        the query cluster than in the target cluster, which separates languages and scripts. The set of all characters
        gives the length bound.
        """
        query = self.ours
        for cluster, centroid in enumerate(target.profiles):
            count_diffs = np.zeros((len(query.profiles), 256))
            count_diffs[:, query.alphabet] = query.profiles * query.lengths.mean()
            count_diffs[:, target.alphabet] -= centroid * target.lengths.mean()
            char_sets = (count_diffs > 0).T.astype(float)
            members = np.flatnonzero(target.kinds == cluster)
            required_counts = (query.counts @ char_sets[query.alphabet])[
                np.arange(len(query.kinds)), query.kinds
            ] - self.edits
            for start in range(0, len(members), _PANEL):
                panel = members[start : start + _PANEL]
                max_counts = (target.counts[panel] @ char_sets[target.alphabet]).max(
                    axis=0
                )
                is_candidate = (required_counts <= max_counts[query.kinds]) & (
                    query.lengths - self.edits <= target.lengths[panel].max()
                )
                yield np.flatnonzero(is_candidate), panel

    def by_segments(
        self, rows: np.ndarray, target: Tile, panel: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each strip of ``panel``, yield the matched ``rows``, the strip and a mask of pairs missing few segments."""
        start = self.ours.starts[rows].min()
        end = self.ours.ends[rows].max()
        positions = np.arange(
            start, start + (end - start) // self.width * self.width, self.step
        )
        segments = self.segments[start // self.step :][: len(positions)].take(
            rows, axis=1
        )
        windows = self._windows(positions, rows, target, panel)
        miss_counters = _BitSlicedCounters(self.edits[rows])
        for strip in np.split(panel, range(_STRIP_SIZE, len(panel), _STRIP_SIZE)):
            tables = _iter_missing_gram_masks(target.grams[strip], *windows, self.bits)
            passed = _segment_filter_mask(
                segments, tables, miss_counters, self.width // self.step
            )
            matched = np.flatnonzero(passed != 0)
            yield rows[matched], strip, passed[matched, None] & _BIT_MASKS[
                : len(strip)
            ] != 0

    def _windows(
        self, positions: np.ndarray, rows: np.ndarray, target: Tile, panel: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of target positions to search for each query segment. Both bounds are non-decreasing.

        With k edits, no character shifts more than k / 2 relative to the midpoint. Also, given more than k disjoint
        segments, one is unchanged and has no more edits than segments on either side (Li, Deng, Wang and Feng,
        "Pass-Join", 2011). Windows therefore narrow towards both ends of a text.
        """
        starts = self.ours.starts[rows]
        ends = self.ours.ends[rows]
        max_edits = self.edits[rows].max()
        target_starts = target.starts[panel]
        target_ends = target.ends[panel]
        segments_before = (positions - starts.min()) // self.width
        segments_after = (ends.max() - positions) // self.width - 1

        def max_shift(sign: int) -> np.ndarray:
            def max_offset(
                target_positions: np.ndarray, query_positions: np.ndarray
            ) -> int:
                return (sign * target_positions).max() - (sign * query_positions).min()

            endpoint_bound = np.minimum(
                max_offset(target_starts, starts) + segments_before,
                max_offset(target_ends, ends) + segments_after,
            )
            return np.minimum(
                endpoint_bound,
                (max_offset(target_starts + target_ends, starts + ends) + max_edits)
                // 2,
            )

        window_starts = np.clip(positions - max_shift(-1), 0, target.grams.shape[1])
        return window_starts, np.clip(
            positions + max_shift(1) + 1, window_starts, target.grams.shape[1]
        )

    def by_prefixes(
        self, rows: np.ndarray, target: Tile, target_rows: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of ``rows`` and ``target_rows`` is within budget after trimming equal-length suffixes.

        Uses the bit-vector edit distance of Myers (1999) on blocks of 64 query characters, vectorized over all pairs.
        """
        query = self.ours
        edits = self.edits[rows]
        pair_idx = np.arange(len(rows))
        prefix_length = int(min(query.lengths[rows].min(), 3 * edits.max() // 2 + 12))
        target_prefix_lengths = (
            prefix_length + target.lengths[target_rows] - query.lengths[rows]
        ).clip(min=0)
        query_codes = _extract_prefixes(query, rows, prefix_length)
        target_codes = _extract_prefixes(
            target, target_rows, int(target_prefix_lengths.max())
        )
        pos_carries = np.ones(target_codes.shape, np.uint8)
        neg_carries = np.zeros(target_codes.shape, np.uint8)
        for start in range(0, prefix_length, 64):
            match_masks = np.zeros(256 * len(rows), np.uint64)
            top_bit = min(63, prefix_length - start - 1)
            for bit, codes in zip(_BIT_MASKS, query_codes[start:]):
                np.add.at(match_masks, codes * np.int64(len(rows)) + pair_idx, bit)
            vert_pos = np.full(len(rows), _ALL_BITS)
            vert_neg = np.zeros(len(rows), np.uint64)
            for codes, pos_carry, neg_carry in zip(
                target_codes, pos_carries, neg_carries
            ):
                matches = (
                    match_masks.take(codes * np.int64(len(rows)) + pair_idx) | neg_carry
                )
                diag_zero = (
                    ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
                )
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                horiz_neg = vert_pos & diag_zero
                shifted_pos = horiz_pos << 1 | pos_carry
                shifted_neg = horiz_neg << 1 | neg_carry
                pos_carry[:], neg_carry[:] = (
                    horiz_pos >> top_bit & 1,
                    horiz_neg >> top_bit & 1,
                )
                vert_pos = shifted_neg | ~(diag_zero | shifted_pos)
                vert_neg = shifted_pos & diag_zero
        deltas = (pos_carries - neg_carries).view(np.int8) * (
            np.arange(len(target_codes))[:, None] < target_prefix_lengths
        )
        return prefix_length + deltas.sum(axis=0) <= edits


def _extract_prefixes(tile: Tile, rows: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` codes of each of ``rows`` as a column. Values past the end of a text are undefined."""
    starts = rows * tile.codes.shape[1] + tile.starts[rows]
    codes = np.empty((length, len(rows)), np.uint8)
    for offset, out_row in enumerate(codes):
        tile.codes.take(starts + offset, out=out_row, mode="clip")
    return codes


def _segment_filter_mask(
    segments: np.ndarray,
    tables: Iterator[np.ndarray],
    miss_counters: _BitSlicedCounters,
    density: int,
) -> np.ndarray:
    """Return bitmasks of the target texts whose count of missing, disjoint ``segments`` is within the limit.

    Long texts match many segments by chance, so each run of ``density`` consecutive segments overlaps. A missing
    segment is counted unless it overlaps the last one counted.
    """
    miss_counters.reset()
    if density == 1:
        for hashes, missing_masks in zip(segments, tables):
            miss_counters.add(
                missing_masks.take(
                    hashes, axis=0, out=miss_counters.spare(), mode="wrap"
                )
            )
        return miss_counters.within_limits()
    recent_misses = np.zeros((density, segments.shape[1]), np.uint64)
    eligible = np.full(segments.shape[1], _ALL_BITS)
    for i, (hashes, missing_masks) in enumerate(zip(segments, tables)):
        misses = missing_masks.take(
            hashes, axis=0, out=recent_misses[i % density], mode="wrap"
        )
        misses &= eligible
        eligible ^= misses
        if i % density == density - 1:
            miss_counters.add(np.invert(eligible, out=miss_counters.spare()))
        eligible ^= recent_misses[(i + 1) % density]
    return miss_counters.within_limits()


def _iter_missing_gram_masks(
    grams: np.ndarray,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
    hash_bits: int,
) -> Iterator[np.ndarray]:
    """For each window, yield a table from hash to a bitmask of the texts missing it. The table is updated in place."""
    size = grams.shape[1]
    hashes = grams.T.astype(np.intp, order="C")
    entry_masks = np.tile(_BIT_MASKS[: len(grams)], (size, 1))
    exit_masks = entry_masks.copy()

    # If an n-gram recurs before it leaves the sliding window, leave its bit unchanged.
    shift = size.bit_length()
    dtype = np.uint32 if hash_bits + shift <= 32 else np.uint64
    sorted_keys = np.sort(
        grams.astype(dtype) << shift | np.arange(size, dtype=dtype), axis=1
    ).ravel()
    repeats = np.flatnonzero(sorted_keys[1:] ^ sorted_keys[:-1] < 2**shift)
    repeats = repeats[repeats % size < size - 1]
    prev_positions = sorted_keys[repeats] & 2**shift - 1
    next_positions = sorted_keys[repeats + 1] & 2**shift - 1
    entry_windows, exit_windows = (
        np.searchsorted(bounds, np.arange(size), "right")
        for bounds in (window_ends, window_starts)
    )
    stays_in_window = entry_windows[next_positions] <= exit_windows[prev_positions]
    text_idx = repeats[stays_in_window] // size
    entry_masks[next_positions[stays_in_window], text_idx] = exit_masks[
        prev_positions[stays_in_window], text_idx
    ] = 0

    missing_masks = np.full(2**hash_bits, _ALL_BITS)
    prev_start = 0
    prev_end = 0
    missing_masks[0] = 0
    hashes = hashes.ravel()
    entry_masks = entry_masks.ravel()
    exit_masks = exit_masks.ravel()
    for start, end in zip(
        (window_starts * len(grams)).tolist(), (window_ends * len(grams)).tolist()
    ):
        np.subtract.at(missing_masks, hashes[prev_end:end], entry_masks[prev_end:end])
        np.add.at(missing_masks, hashes[prev_start:start], exit_masks[prev_start:start])
        prev_start, prev_end = start, end
        yield missing_masks


class _BitSlicedCounters:
    """One counter per bit of a word array, with one limit per word. Each binary digit is stored as a bit plane.

    Counters are initialized to overflow when they exceed their limit. Carry-save addition combines arrays two at a
    time, at an amortized cost of five operations per array regardless of the number of digits.
    """

    def __init__(self, limits: np.ndarray):
        bit_positions = np.arange(int(limits.max()).bit_length())[:, None]
        self._starts = ((limits >> bit_positions & 1) - 1).view(np.uint64)
        self._digits = list(self._starts.copy())
        self._over = np.zeros(len(limits), np.uint64)
        self._waiting: dict[int, np.ndarray] = {}
        self._spares: list[np.ndarray] = []

    def reset(self) -> None:
        """Reset all counters."""
        for digit, initial in zip(self._digits, self._starts):
            digit[:] = initial
        self._over[:] = 0

    def spare(self) -> np.ndarray:
        """Return a reusable buffer to fill and pass to :meth:`add`."""
        return self._spares.pop() if self._spares else np.empty_like(self._over)

    def add(self, carry: np.ndarray, start_position: int = 0) -> None:
        """Add the bits of ``carry`` to the counters. Takes ownership of the array and may overwrite it."""
        for position, digit in enumerate(self._digits[start_position:], start_position):
            if (pending := self._waiting.pop(position, None)) is None:
                self._waiting[position] = carry
                return
            carry ^= pending
            pending ^= digit
            digit ^= carry
            carry |= pending
            carry ^= digit
            self._spares.append(pending)
        self._over |= carry
        self._spares.append(carry)

    def within_limits(self) -> np.ndarray:
        """Return bitmasks of the counters that do not exceed their row's limit."""
        while self._waiting:
            carry = self._waiting.pop(position := min(self._waiting))
            self._digits[position] ^= carry
            self.add(carry & ~self._digits[position], position + 1)
        return ~self._over
