"""Exact substring deduplication using suffix arrays and longest previous factors.

A *window* is the first ``min_length`` bytes of a suffix. Its *label* is its minimizer: the minimum hash of its
half-length substrings. Equal windows therefore have equal labels, and adjacent windows usually share one. A *segment*
is a run of windows with the same label. Partitioning the corpus's suffix array by label preserves every match and
allows each segment to be shuffled as a single string.

1. Count labels across the corpus. A label that occurs once cannot be part of a duplicate, which prunes most text.
2. Shuffle the remaining segments into buckets by label. Before each hop, a sparse suffix array over the segment starts
   resolves those that are a previous factor in full, so each sender forwards only the first copy.
3. Build a suffix array of all windows in each bucket, and report those with a long enough previous factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tidemark.llm import arrays
from tidemark.llm.blocks import BLOCK_BYTES, serialize_blocks, cogroup_blocks
from tidemark.llm.documents import MAX_DOC_ID, select_columns, text_bytes
from tidemark.llm.scratch import checkpoint_reliably
from tidemark.llm.suffixes import SuffixArray
from tidemark.llm.tally import ShufflePlan, KeyCounter
from tidemark.llm.tasks import Columns, map_groups

_CACHED_WINDOWS = 1 << 15
_SEGMENTS_PER_SORT = 20_000
# Each serialized segment has four 64-bit metadata fields: document id, block, start and count.
_NUMBER_BYTES = 32

# A message is either a chunk of segments addressed to a bucket, or a match result addressed to a block. A result marks
# ``counts`` windows from each of ``starts`` as duplicates. If ``twins`` is set, they instead inherit the duplicate
# status of the windows at those offsets.
_MESSAGE_SCHEMA = (
    "sender LONG, bucket LONG, segments ARRAY<BINARY>, block LONG, starts ARRAY<INT>, counts ARRAY<INT>, "
    "twins ARRAY<INT>"
)
_RESULT_SCHEMA = "doc_id LONG, n_bytes LONG, removed ARRAY<STRUCT<start: LONG, length: LONG>>, kept BINARY"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    hot_segments: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans, as ``start`` and
    ``length`` in UTF-8 bytes), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD where a
    removal split a character). Substrings are matched against the original input and never cross document boundaries.

    Rows with the same id, such as duplicate rows, are not deduplicated against each other. NULL ids sort last. Nothing
    is removed from NULL, empty or too-short texts. Other columns are ignored, and empty input gives empty output.

    To limit skew, a label's windows are shuffled individually if its segment count exceeds both ``hot_segments`` and
    the number of blocks, counting copies within a block once. ``hot_segments`` and ``block_bytes`` affect performance
    but not the result.
    """
    if min_length < 16:
        raise ValueError("min_length must be at least 16 bytes.")
    blocks = checkpoint_reliably(
        serialize_blocks(
            select_columns(docs, "doc_id", "text").select("doc_id", text_bytes()),
            block_bytes,
        )
    )
    finder = _DuplicateFinder(min_length, hot_segments, ShufflePlan.of(blocks))
    label_counter = KeyCounter(partial(_SegmentLabels, length=min_length), finder.route)

    messages = label_counter.join(
        blocks, label_counter.count(blocks), finder.send, _MESSAGE_SCHEMA
    )
    for hop in range(len(finder.route.hops)):
        messages = map_groups(
            finder.route.dealt(messages, hop),
            ["group"],
            partial(finder.receive, hop=hop),
            _MESSAGE_SCHEMA,
        )
    deduplicated = cogroup_blocks(
        blocks,
        messages.select("block", "starts", "counts", "twins"),
        finder.cut,
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a cheap hash of the ``length`` bytes at every position, read as overlapping 64-bit words."""
    count = len(data) - length + 1
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    words ^= words >> np.uint64(32)
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes += words[offset : offset + count]
        hashes *= np.uint64(0xD1342543DE82EF95)
    return hashes


def _max_run_length(length: int) -> int:
    """Return the number of half-length substrings per window, which is also the most windows that one can label."""
    return length - length // 2 + 1


def _hash_rows(text: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix."""
    hashes = np.zeros(len(text), np.uint64)
    for column in np.pad(text, ((0, 0), (0, -text.shape[1] % 8))).view(np.uint64).T:
        hashes = arrays.splitmix64(hashes ^ column)
    return hashes


class _SegmentLabels:
    """The segments of a block: ``counts`` windows from each of ``starts``, in document ``rows``, with labels ``keys``.

    ``recurs`` marks labels that occur more than once in the block. A block sends only one copy of identical segments,
    so the other copies get zero ``weights``. Otherwise, the labels of every repeated passage would become hot keys in
    a large enough corpus.
    """

    def __init__(self, docs: pa.RecordBatch, length: int):
        self.length = length
        self.data, bounds = arrays.flatten_to_bytes(docs["text"])
        window_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[bounds] = is_boundary[window_ends] = True

        starts = [np.empty(0, np.int64)]
        labels = [np.empty(0, np.uint64)]
        prev_label = None
        for offset in range(0, len(self.data) - length + 1, _CACHED_WINDOWS):
            min_hashes = _hash_substrings(
                self.data[offset : offset + _CACHED_WINDOWS + length - 1], length // 2
            )
            covered = 1
            while step := min(covered, _max_run_length(length) - covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            is_start = is_boundary[offset : offset + len(min_hashes)]
            is_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            is_start[0] |= min_hashes[0] != prev_label
            prev_label = min_hashes[-1]
            local_starts = np.flatnonzero(is_start)
            starts.append(local_starts + offset)
            labels.append(min_hashes[local_starts])

        starts = np.concatenate(starts)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        ends = np.minimum(np.append(starts, len(self.data))[1:], window_ends[rows])
        # Split runs over the maximum length, which only occur in periodic text. Windows that cross documents are dropped.
        n_segments = -((starts - ends).clip(max=0) // _max_run_length(length))
        self.starts = np.repeat(starts, n_segments) + arrays.concat_ranges(
            0, n_segments
        ) * _max_run_length(length)
        self.counts = np.minimum(
            np.repeat(ends, n_segments) - self.starts, _max_run_length(length)
        )
        self.rows = np.repeat(rows, n_segments)
        self.keys = np.repeat(arrays.splitmix64(np.concatenate(labels)), n_segments)

        groups = arrays.HashGroups(self.keys)
        self.recurs = groups.spread(groups.totals() > 1)
        self.weights, recurring = ~self.recurs, np.flatnonzero(self.recurs)
        self.weights[
            recurring[
                arrays.HashGroups(
                    _hash_rows(self.text(recurring)) ^ self.keys[recurring]
                ).firsts
            ]
        ] = True

    def text(self, selection: np.ndarray) -> np.ndarray:
        """Return the bytes of the selected segments as a zero-padded matrix with one row per segment."""
        max_windows = _max_run_length(self.length)
        width = max_windows + self.length - 1
        text = sliding_window_view(np.pad(self.data, (0, width)), width)[
            self.starts[selection]
        ]
        text[:, self.length :] *= (
            np.arange(1, max_windows) < self.counts[selection, None]
        )
        return text


@dataclass(frozen=True)
class _Segments:
    """A columnar batch of segments. Each row of ``text`` holds one segment's bytes, padded with zeros."""

    keys: np.ndarray
    text: np.ndarray
    doc_ids: np.ndarray
    blocks: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def __getitem__(self, selection) -> _Segments:
        return _Segments(*(column[selection] for column in vars(self).values()))

    def places(self, selection: np.ndarray) -> np.ndarray:
        """Return the locations of the selected segments as three rows: ``blocks``, ``starts`` and ``counts``."""
        return np.stack(
            [self.blocks[selection], self.starts[selection], self.counts[selection]]
        )

    @staticmethod
    def in_key_order(parts: list[_Segments]) -> _Segments:
        merged = _Segments(
            *map(np.concatenate, zip(*(vars(part).values() for part in parts)))
        )
        return merged[arrays.argsort_hashes(merged.keys)]


@dataclass(frozen=True)
class _DuplicateFinder:
    length: int
    hot_segments: int
    route: ShufflePlan

    @property
    def width(self) -> int:
        return _max_run_length(self.length) + self.length - 1

    def send(
        self,
        block: int,
        docs: pa.RecordBatch,
        labels: _SegmentLabels,
        label_counts: np.ndarray,
    ) -> Iterator[Columns]:
        """Emit messages for the segments of a block whose label occurs more than once."""
        candidates = np.flatnonzero((label_counts > 1) | labels.recurs)
        starts = labels.starts[candidates]
        counts = labels.counts[candidates]
        keys = self.route.shorten(labels.keys)
        doc_ids = (
            docs["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[labels.rows[candidates]]
        )
        segments = _Segments(
            keys[candidates],
            labels.text(candidates),
            doc_ids,
            np.full(len(candidates), block),
            starts,
            counts,
        )

        suffixes, is_duplicate = self._whole_repeats(segments)
        canonical_indices = suffixes.first_twins()
        is_local_copy = ~is_duplicate & (
            canonical_indices != np.arange(len(canonical_indices))
        )
        yield _build_match_messages(segments.places(is_duplicate))
        yield _build_match_messages(
            segments.places(is_local_copy),
            twins=starts[canonical_indices[is_local_copy]],
        )

        segments = segments[~is_duplicate & ~is_local_copy]
        # Even a single window can arrive once per block, and there are up to twice as many blocks as buckets.
        is_hot = np.isin(
            segments.keys,
            keys[label_counts > max(self.hot_segments, 2 << self.route.hops[-1])],
        )
        yield self._chunks(
            block,
            _Segments.in_key_order([segments[~is_hot], self._singly(segments[is_hot])]),
            hop=0,
        )

    def receive(self, messages: pa.Table, hop: int) -> Iterator[Columns]:
        """Find duplicates in a relay or bucket and emit one result per block. Results from earlier hops pass through."""
        matches = messages.filter(messages["segments"].is_null())
        yield {name: matches[name] for name in matches.schema.names}
        chunks = messages["segments"].drop_null().to_pylist()
        if not chunks:
            return
        segments = self._unpack(chunks)
        duplicates = []
        unresolved = []
        order = arrays.argsort_hashes(segments.keys)
        keys = segments.keys[order]
        for start, end in pairwise(
            [*np.unique(np.searchsorted(keys, keys[::_SEGMENTS_PER_SORT])), len(keys)]
        ):
            batch = segments[order[start:end]]
            _, is_duplicate = self._whole_repeats(batch)
            duplicates.append(batch.places(is_duplicate))
            if hop + 1 < len(self.route.hops):
                unresolved.append(batch[~is_duplicate])
            else:
                duplicates.append(self._repeated_windows(batch[~is_duplicate]))
        yield _build_match_messages(np.hstack(duplicates))
        if unresolved:
            yield self._chunks(
                messages["relay"][0].as_py(),
                _Segments.in_key_order(unresolved),
                hop + 1,
            )

    def cut(self, _: int, docs: pa.RecordBatch, matches: pa.Table) -> Iterator[Columns]:
        """Remove the bytes covered by a block's duplicate windows."""
        data, bounds = arrays.flatten_to_bytes(docs["text"])

        def expand_offsets(table: pa.Table, column: str) -> np.ndarray:
            return arrays.concat_ranges(
                *(
                    table[name].combine_chunks().flatten().to_numpy()
                    for name in (column, "counts")
                )
            )

        removed = np.zeros(len(data), bool)
        local_copies = matches.filter(matches["twins"].is_valid())
        removed[
            expand_offsets(matches.filter(matches["twins"].is_null()), "starts")
        ] = True
        removed[expand_offsets(local_copies, "starts")] = removed[
            expand_offsets(local_copies, "twins")
        ]
        # Only the first byte of each window is marked so far. Extend the mask over the whole window.
        covered = 1
        while step := min(covered, self.length - covered):
            removed[step:] |= removed[:-step]
            covered += step

        starts, ends = arrays.find_true_runs(removed, bounds)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - starts], ["start", "length"]
        )
        yield {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": arrays.to_list_column(spans, rows, len(docs)),
            "kept": arrays.to_binary_column(
                data[~removed],
                arrays.lengths_to_bounds(arrays.row_sums(~removed, bounds)),
            ),
        }

    def _whole_repeats(self, segments: _Segments) -> tuple[SuffixArray, np.ndarray]:
        """Return the suffix array of the segment starts and a mask of the segments that are a previous factor in full.

        Every window in such a segment is a duplicate and never a first occurrence, so it need not be forwarded.
        """
        sizes = segments.counts + self.length - 1
        suffixes = SuffixArray(segments.text, sizes, segments.doc_ids)
        return suffixes, suffixes.longest_previous_factors() == sizes

    def _repeated_windows(self, segments: _Segments) -> np.ndarray:
        label_counts = np.diff(arrays.run_bounds(segments.keys))
        windows = self._windows(segments[np.repeat(label_counts > 1, label_counts)])
        suffixes = SuffixArray(
            windows.text, np.full(len(windows.keys), self.length), windows.doc_ids
        )
        return windows.places(suffixes.longest_previous_factors() >= self.length)

    def _windows(self, segments: _Segments) -> _Segments:
        rows = np.repeat(np.arange(len(segments.keys)), segments.counts)
        offsets = arrays.concat_ranges(0, segments.counts)
        text = sliding_window_view(segments.text, self.length, axis=1)[rows, offsets]
        locations = (
            segments.doc_ids[rows],
            segments.blocks[rows],
            segments.starts[rows] + offsets,
        )
        return _Segments(segments.keys[rows], text, *locations, np.ones_like(offsets))

    def _singly(self, segments: _Segments) -> _Segments:
        """Split segments into single windows keyed by content hash.

        This spreads a hot label across buckets while keeping equal windows co-located.
        """
        windows = self._windows(segments)
        text = np.pad(windows.text, ((0, 0), (0, self.width - self.length)))
        return replace(
            windows, keys=self.route.shorten(_hash_rows(windows.text)), text=text
        )

    def _chunks(self, sender: int, segments: _Segments, hop: int) -> Columns:
        """Serialize segments into one compressed chunk per bucket.

        Chunks shrink as the bucket count grows, so a chunk's metadata fields share one frame, split into byte planes.
        """
        keys, text, *metadata = vars(segments).values()
        buckets, bounds = self.route.buckets(keys, hop)
        compress = zstandard.ZstdCompressor(level=3).compress
        metadata_bytes = np.stack(metadata, axis=1, dtype="<i8").view(np.uint8)
        text_frames = [
            compress(text[start:end].tobytes())
            for start, end in pairwise(bounds.tolist())
        ]
        byte_planes = [
            compress(metadata_bytes[start:end].T.tobytes())
            for start, end in pairwise(bounds.tolist())
        ]
        packed = zip(self.route.pack(keys, bounds), text_frames, byte_planes)
        return {
            "sender": np.full(len(buckets), sender),
            "bucket": buckets,
            "segments": list(packed),
        }

    def _unpack(self, chunks: list[list[bytes]]) -> _Segments:
        keys, text_frames, byte_planes = zip(*chunks)
        decompress = zstandard.ZstdDecompressor().decompress
        text = np.frombuffer(b"".join(map(decompress, text_frames)), np.uint8)
        byte_planes = np.hstack(
            [
                np.frombuffer(decompress(frame), np.uint8).reshape(_NUMBER_BYTES, -1)
                for frame in byte_planes
            ]
        )
        metadata = np.ascontiguousarray(byte_planes.T).view("<i8").T
        return _Segments(
            self.route.unpack(keys), text.reshape(-1, self.width), *metadata
        )


def _build_match_messages(
    locations: np.ndarray, **extra_columns: np.ndarray
) -> Columns:
    """Build one match message per block.

    The block id is also used as sender and bucket, which spreads the messages across groups in the remaining hops.
    """
    blocks, starts, counts = locations
    groups = arrays.HashGroups(blocks.view(np.uint64))
    blocks = blocks[groups.firsts]
    bounds = groups.bounds.astype(np.int32)
    columns = {
        name: pa.ListArray.from_arrays(bounds, values.astype(np.int32)[groups.order])
        for name, values in {
            "starts": starts,
            "counts": counts,
            **extra_columns,
        }.items()
    }
    return {"sender": blocks, "bucket": blocks, "block": blocks, **columns}
