"""NumPy helpers for the hashes and ragged rows that tasks work on.

Ragged rows are one flat array and its ``bounds``: row i is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

_ZSTD_FRAME_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Integers scrambled one to one into uniform 64-bit hashes, by the SplitMix64 generator's output step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable sort order of 64-bit hashes.

    Sorting values is several times faster than sorting indexes, so the indexes ride in the low bits. That leaves
    the second sort almost nothing to do.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows that have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For every value, the row that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of every row; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, one after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true ``flags`` within each row."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[bounds] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


class HashGroups:
    """The groups of equal values in an array of hashes, in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self.order = argsort_hashes(hashes)
        self.bounds = run_bounds(hashes[self.order])
        self.firsts = self.order[self.bounds[:-1]]

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Every group's weight, or its size."""
        return (
            np.diff(self.bounds)
            if weights is None
            else row_sums(weights[self.order], self.bounds)
        )

    def spread(self, per_group: np.ndarray) -> np.ndarray:
        """For every hash, the value of its group."""
        values = np.empty(len(self.order), per_group.dtype)
        values[self.order] = np.repeat(per_group, np.diff(self.bounds))
        return values


def count_occurrences_in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For every hash, how often it occurs in its own row."""
    groups = HashGroups(hashes ^ splitmix64(rows))
    return groups.spread(groups.totals())


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without NULLs, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ragged bytes as an Arrow column."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_column(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.Array:
    """An Arrow column of ``n_rows`` lists. ``rows`` names the list of every value; within one, order is kept."""
    bounds = lengths_to_bounds(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), values.take(np.argsort(rows, kind="stable"))
    )


def compress_rows(numbers: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Compress each row of integers. Each byte position is coded alone, as the high ones are nearly constant.

    Setting up a compressor costs more than coding a short row, so all rows share one. No row may be empty.
    """
    numbers = numbers.astype("<u8")
    widths = [
        max(1, (most.bit_length() + 7) // 8)
        for most in np.maximum.reduceat(numbers, bounds[:-1]).tolist()
    ]
    planes = [
        plane.tobytes()
        for plane in numbers.view(np.uint8).reshape(-1, 8).T[: max(widths, default=0)]
    ]
    settings = zstandard.ZstdCompressionParameters(
        compression_level=1, format=_ZSTD_FRAME_FORMAT, write_content_size=False
    )
    compressor = zstandard.ZstdCompressor(compression_params=settings)
    end_of_plane = zstandard.COMPRESSOBJ_FLUSH_BLOCK

    def pack(width: int, start: int, end: int) -> bytes:
        stream = compressor.compressobj(size=width * (end - start))
        parts = [
            stream.compress(plane[start:end]) + stream.flush(end_of_plane)
            for plane in planes[: width - 1]
        ]
        return b"".join(
            [
                bytes([width]),
                *parts,
                stream.compress(planes[width - 1][start:end]),
                stream.flush(),
            ]
        )

    return list(map(pack, widths, bounds[:-1].tolist(), bounds[1:].tolist()))


def decompress_rows(packed: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The unsigned 64-bit integers in any rows from :func:`pack_rows`, and their bounds."""
    new_stream = zstandard.ZstdDecompressor(format=_ZSTD_FRAME_FORMAT).decompressobj
    rows = [
        np.frombuffer(new_stream().decompress(row[1:]), np.uint8).reshape(row[0], -1)
        for row in packed
    ]
    bounds = lengths_to_bounds([row.shape[1] for row in rows])
    planes = np.zeros((max(map(len, rows), default=0), bounds[-1]), np.uint8)
    for row, (start, end) in zip(rows, pairwise(bounds.tolist())):
        planes[: len(row), start:end] = row
    numbers = np.zeros((bounds[-1], 8), np.uint8)
    for position, plane in enumerate(planes):
        numbers[:, position] = plane
    return numbers.view("<u8").ravel(), bounds
