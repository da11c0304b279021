"""SimHash fingerprints, pigeonhole blocking keys and edit distances for fuzzy string matching."""

from __future__ import annotations

import math
from itertools import combinations, pairwise

import numpy as np

from tidemark.llm import arrays

# Shorter shingles are so common within a language that all long lines would get similar hashes.
SHINGLE_BYTES = 7
SIMHASH_BITS = 128

# With one of six parts omitted, strings that share a gapped hash have about 80% of their characters in common.
GAP_PARTS = 6
_BAND_BITS = 6
_MIN_GAPPED_LENGTH = 10
_HASH_MULTIPLIER = 0xD1342543DE82EF95
_STRINGS_PER_BATCH = 256

# Greedy alignment resumes at the next match of _ANCHOR characters, at most _DRIFT positions off the diagonal.
_ANCHOR, _DRIFT = 8, 64

# Votes are summed in packed 64-bit words (SWAR): 3 per 2-bit lane, 5 such sums per nibble, and 17 of those per byte.
_GROUP, _GROUPS_PER_BYTE = 15, 17
_ONE_IN_TWO, _TWO_IN_FOUR, _FOUR_IN_EIGHT = (
    np.uint64(0x0101010101010101 * byte) for byte in (0x55, 0x33, 0x0F)
)
_GROUPS_PER_BATCH = 2048


def simhashes(strings: list[bytes]) -> np.ndarray:
    """Return the 128-bit SimHash of each string as a low and a high 64-bit word.

    Each bit is a majority vote over the shingle hashes, so similar strings have a small Hamming distance
    (Charikar, 2002). Every string must be at least ``SHINGLE_BYTES`` long.
    """
    lengths = np.fromiter(map(len, strings), np.int64)
    n_shingles = lengths - SHINGLE_BYTES + 1
    n_groups = -(-lengths // _GROUP)
    padded = b"".join(
        [*map(bytes.ljust, strings, (n_groups * _GROUP).tolist()), bytes(8)]
    )
    votes = _count_group_votes(
        padded,
        np.repeat(n_shingles, n_groups) - arrays.concat_ranges(0, n_groups) * _GROUP,
    )

    n_chunks = -(-n_groups // _GROUPS_PER_BYTE)
    starts = (
        np.repeat(arrays.lengths_to_bounds(n_groups)[:-1], n_chunks)
        + arrays.concat_ranges(0, n_chunks) * _GROUPS_PER_BYTE
    )
    bit_counts = np.empty((len(starts), 2, 8, 8), np.uint8)
    for word, bit in np.ndindex(2, 8):
        sums = np.add.reduceat(
            votes[word, bit % 4] >> np.uint64(bit & 4) & _FOUR_IN_EIGHT, starts
        )
        bit_counts[:, word, :, bit] = sums.view(np.uint8).reshape(-1, 8)

    bit_counts = bit_counts.reshape(-1, SIMHASH_BITS)
    is_first = arrays.concat_ranges(0, n_chunks) == 0
    totals = bit_counts[is_first].astype(np.int32)
    totals[n_chunks > 1] += np.add.reduceat(
        bit_counts[~is_first],
        arrays.lengths_to_bounds(n_chunks[n_chunks > 1] - 1)[:-1],
        dtype=np.int32,
    )
    return (
        np.packbits(totals > n_shingles[:, None] // 2, bitorder="little")
        .view("<u8")
        .reshape(-1, 2)
    )


def _count_group_votes(padded: bytes, n_shingles: np.ndarray) -> np.ndarray:
    """Count the per-bit votes of the first ``n_shingles`` shingles in each byte group.

    Row (w, b) holds the packed counts for every fourth bit of word w, starting at bit b.
    """
    words = np.ndarray((_GROUP, len(n_shingles)), "<u8", padded, strides=(1, _GROUP))
    votes = np.empty((2, 4, len(n_shingles)), np.uint64)
    for start in range(0, len(n_shingles), _GROUPS_PER_BATCH):
        batch = slice(start, start + _GROUPS_PER_BATCH)
        hashes = arrays.splitmix64(
            np.bitwise_and(
                words[:, batch], np.uint64(256**SHINGLE_BYTES - 1), order="C"
            )
        )
        hashes[np.arange(_GROUP)[:, None] >= n_shingles[batch]] = 0
        for word, values in enumerate((hashes, derive_high_words(hashes))):
            a, b, c = values.reshape(3, 5, -1)
            a_xor_b = a ^ b
            sum_bits = a_xor_b ^ c
            carry_bits = a & b | a_xor_b & c
            swap_mask = (sum_bits >> np.uint64(1) ^ carry_bits) & _ONE_IN_TWO
            for parity, lane_counts in enumerate(
                (sum_bits ^ swap_mask << np.uint64(1), carry_bits ^ swap_mask)
            ):
                for shift in (0, 2):
                    votes[word, shift + parity, batch] = (
                        lane_counts >> np.uint64(shift) & _TWO_IN_FOUR
                    ).sum(axis=0)
    return votes


def derive_high_words(hashes: np.ndarray) -> np.ndarray:
    """Derive the high words that extend 64-bit hashes to 128 bits. Zero maps to zero."""
    product = hashes * np.uint64(_HASH_MULTIPLIER)
    return product ^ product >> np.uint64(32)


def pigeonhole_masks(n_blocks: int, n_matching: int) -> list[int]:
    """Return a bit mask for each combination of ``n_matching`` out of ``n_blocks`` SimHash blocks.

    Hashes that differ in at most ``n_blocks - n_matching`` bits are equal under at least one mask
    (Manku, Jain and Das Sarma, 2007).
    """
    block_masks = [
        2**end - 2**start
        for start, end in pairwise(
            SIMHASH_BITS * n // n_blocks for n in range(n_blocks + 1)
        )
    ]
    return [sum(selected) for selected in combinations(block_masks, n_matching)]


def length_bands(lengths: np.ndarray) -> np.ndarray:
    """Assign each length to two bands, so that similar lengths share one.

    The bands are the two largest numbers with at most six significant bits that do not exceed the length.
    """

    def round_down(values: np.ndarray) -> np.ndarray:
        shift = (np.frexp(values)[1] - _BAND_BITS).clip(min=0)
        return values >> shift << shift

    upper = round_down(lengths.astype(np.int64))
    return np.stack([upper, round_down(upper - 1)], axis=1)


def gapped_hashes(strings: list[str]) -> np.ndarray:
    """Hash each string with one part omitted, for every part of each of its :func:`length_bands`.

    Parts before the gap are aligned to the start of the string, and parts after it to the end. A single edit falls
    into one gap and leaves that hash unchanged. Bands under ten characters hash the whole string, because too little
    would remain otherwise.
    """
    batches = [
        strings[start : start + _STRINGS_PER_BATCH]
        for start in range(0, len(strings) or 1, _STRINGS_PER_BATCH)
    ]
    powers = np.cumprod(
        np.full(
            max(sum(map(len, batch)) for batch in batches) + 1,
            _HASH_MULTIPLIER,
            np.uint64,
        )
    )
    return np.concatenate([_gapped_hashes_batch(batch, powers) for batch in batches])


def _gapped_hashes_batch(strings: list[str], powers: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    bounds = arrays.lengths_to_bounds(list(map(len, strings)))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        np.multiply(code_points, powers[: len(code_points)], out=prefix_sums[1:]),
        out=prefix_sums[1:],
    )

    def hash_range(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of a range, divided by its starting power to make it position-independent."""
        inverse = powers[len(code_points) - start] * np.uint64(
            pow(_HASH_MULTIPLIER, -len(code_points), 2**64)
        )
        return (prefix_sums[end] - prefix_sums[start]) * inverse

    starts = bounds[:-1, None, None]
    ends = bounds[1:, None, None]
    bands = length_bands(np.diff(bounds))[:, :, None]
    part_bounds = bands * np.arange(GAP_PARTS + 1) // GAP_PARTS
    prefix_hashes = hash_range(
        starts,
        np.where(bands < _MIN_GAPPED_LENGTH, ends, starts + part_bounds[..., :-1]),
    )
    return arrays.splitmix64(
        arrays.splitmix64(prefix_hashes)
        + hash_range(ends - bands + part_bounds[..., 1:], ends)
    ).astype(np.uint32)


def edit_bound(ours: str, theirs: str) -> int:
    """Return a cheap upper bound on the edit distance by greedily matching substrings and replacing the rest."""
    edits = row = column = start = 0
    while start < len(ours):
        match_pos = theirs.find(
            ours[start : start + _ANCHOR], column, column + start - row + _DRIFT
        )
        if match_pos < 0:
            start += 2
            continue
        edits = edits + max(start - row, match_pos - column)
        offset = match_pos - start
        start = row = _find_first_mismatch(ours, theirs, start, offset)
        column = row + offset
    return edits + max(len(ours) - row, len(theirs) - column)


def within_edits(ours: str, theirs: str, edits: int) -> bool:
    """Return whether the edit distance is at most ``edits``.

    Two lower bounds reject dissimilar strings early: the number of disjoint substrings of ``ours`` missing from the
    corresponding window of ``theirs``, and the distance after trimming equally long suffixes from both strings.
    """
    min_offset = (len(theirs) - len(ours) - edits) // 2
    max_offset = (len(theirs) - len(ours) + edits) // 2
    start = window_start = n_missing = 0
    for end in range(1, len(ours) + 1):
        if ours[start:end] not in theirs[window_start : end + max_offset]:
            start = end
            window_start = max(0, end + min_offset)
            n_missing = n_missing + 1
            if n_missing > edits:
                return False

    min_len = min(len(ours), len(theirs))
    suffix_lens = [
        min_len - prefix_len
        for prefix_len in (3 * edits // 2 + 4, 5 * edits // 2 + 8)
        if prefix_len < min_len
    ]
    distances = (
        edit_distance(ours[: len(ours) - n], theirs[: len(theirs) - n])
        for n in (*suffix_lens, 0)
    )
    return edit_bound(ours, theirs) <= edits or all(
        distance <= edits for distance in distances
    )


def edit_distance(ours: str, theirs: str) -> int:
    """Return the Levenshtein distance.

    The common prefix and suffix are stripped first. Small distances are found by following the diagonals of the
    distance matrix (Ukkonen, 1985), at a cost nearly independent of string length. Larger distances fall back to the
    bit-vector algorithm.
    """
    for _ in range(2):
        prefix_len = _find_first_mismatch(ours, theirs, 0, 0)
        ours = ours[prefix_len:][::-1]
        theirs = theirs[prefix_len:][::-1]
    theirs, ours = sorted((ours, theirs), key=len)

    furthest = {0: 0}
    for edits in range(math.isqrt(len(theirs) // 4)):
        if furthest.get(len(theirs) - len(ours)) == len(ours):
            return edits
        previous, furthest = furthest, {}
        for diagonal in range(
            max(-edits - 1, -len(ours)), min(edits + 1, len(theirs)) + 1
        ):
            row = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            furthest[diagonal] = _find_first_mismatch(
                ours, theirs, min(row, len(ours), len(theirs) - diagonal), diagonal
            )
    return _bit_vector_distance(ours, theirs)


def _find_first_mismatch(ours: str, theirs: str, pos: int, offset: int) -> int:
    """Return the first ``i >= pos`` where ``ours[i]`` differs from ``theirs[i + offset]`` or either string ends."""
    for step in (256, 16, 1):
        while pos + step <= len(ours) and theirs.startswith(
            ours[pos : pos + step], pos + offset
        ):
            pos += step
    return pos


def _bit_vector_distance(ours: str, theirs: str) -> int:
    """Compute the Levenshtein distance with bit vectors, one matrix column at a time (Myers, 1999)."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(ours):
        char_masks[char] = char_masks.get(char, 0) | 1 << index

    # Track the rows of the current matrix column whose vertical delta is +1 or -1.
    full_mask = (1 << len(ours)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in theirs:
        matches = char_masks.get(char, 0) | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(theirs) + vert_pos.bit_count() - vert_neg.bit_count()
