"""Exact, partition-based Jaccard similarity self-join on word shingles.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins",
PVLDB 9(4), 2015. Sets are grouped into bands by size, and each band hashes shingles into its own number of segments.
Two similar sets differ in at most H shingles. If a set allocates H + 1 probe *units* across its segments, any match
therefore has at least one segment with fewer differences than units. One unit probes the segment's exact subset; two
also probe its 1-deletion neighbourhood. Each set selects the units with the shortest posting lists.

A set is indexed in its primary band, and also in the band below if it can have matches there. Most sets have enough
unique segments that their cheapest allocation has zero cost. An initial count filters those out, so deletion
neighbourhoods are only computed for the rest. Because either set of a pair can find the other, a set is omitted from
posting lists longer than any it probes itself. This keeps ordinary documents out of boilerplate posting lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_sort,
    coalesce,
    col,
    isnotnull,
    monotonically_increasing_id,
    struct,
)

from tidemark.llm import arrays
from tidemark.llm.blocks import BLOCK_BYTES, serialize_blocks
from tidemark.llm.documents import (
    replicate_rows,
    doc_id_sort_key,
    select_columns,
    row_hash,
    text_bytes,
)
from tidemark.llm.joins import broadcast_or_salted_join
from tidemark.llm.linkage import find_similar_pairs, find_connected_components
from tidemark.llm.scratch import ScratchSpace, checkpoint_reliably, scratch_space
from tidemark.llm.tally import ShufflePlan, KeyCounter
from tidemark.llm.tasks import Columns
from tidemark.llm.words import Words, hash_strings

# Packs two counts into one integer: a subset's occurrences as a segment (low 32 bits) and as a deletion (high bits).
_DELETION_FLAG = 1 << 32

_SCREENED_SCHEMA = (
    "doc_id LONG, row_hash LONG, n_shingles LONG, digest BINARY, text BINARY"
)
_NODE_SCHEMA = (
    "node LONG, postings ARRAY<LONG>, probes ARRAY<LONG>, rank DOUBLE, payload BINARY"
)


class SimilarTexts(NamedTuple):
    """``pairs`` has ``doc_a``, ``doc_b`` and ``similarity``; ``members`` has ``doc_id`` and ``representative``."""

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased.
    A shorter text is a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ID in the group), ``kept`` (true for exactly one row per group, which has that ID) and ``row_hash``.

    NULL or blank texts have no shingles, match nothing and are kept. Duplicate rows are grouped like any other
    duplicates. NULL IDs sort last, and ties are broken by the smaller ``row_hash``. Other columns are ignored, and
    empty input produces empty output.
    """
    rule = _JaccardRule.of(threshold, shingle_words)
    with scratch_space(docs.sparkSession) as scratch:
        screened, texts, nodes = _build_signature_index(
            docs, rule, block_bytes, scratch
        )
        texts = texts.drop("text").join(
            find_connected_components(nodes, rule.matcher, scratch), "node", "left"
        )
        texts = scratch.table(
            texts.withColumn("component", coalesce("component", "node"))
        )
        representatives = scratch.table(
            texts.groupBy("component").agg(F.min("first").alias("first"))
        )
        groups = broadcast_or_salted_join(
            texts.drop("first"), representatives, "component", spread_by="node"
        ).select("digest", "first")

        rows = broadcast_or_salted_join(
            screened.drop("text"), scratch.table(groups), "digest", spread_by="place"
        )
        representative = coalesce("first", "place")
        result_cols = representative["doc_id"].alias("component_id"), (
            representative == col("place")
        ).alias("kept")
        return checkpoint_reliably(
            rows.select("doc_id", "n_shingles", *result_cols, "row_hash")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their original columns."""
    return replicate_rows(
        docs,
        near_duplicate_groups(docs, threshold, shingle_words),
        col("kept"),
        ["text"],
    )


def find_similar_texts(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarTexts:
    """Return all pairs of distinct word sequences that match under :func:`near_duplicate_groups`, with similarities.

    Documents with identical word sequences are deduplicated before pairing and represented by the first one. A group
    of n distinct but similar texts can still produce up to n * (n - 1) / 2 pairs.
    """
    rule = _JaccardRule.of(threshold, shingle_words)
    with scratch_space(docs.sparkSession) as scratch:
        screened, texts, nodes = _build_signature_index(
            docs, rule, BLOCK_BYTES, scratch
        )
        ids = texts.select("node", "first.doc_id")
        pairs = (
            find_similar_pairs(nodes, rule.matcher, scratch)
            .join(ids.toDF("a", "x"), "a")
            .join(ids.toDF("b", "y"), "b")
        )
        sorted_ids = array_sort(array("x", "y"))
        members = broadcast_or_salted_join(
            screened.drop("text"),
            texts.select("digest", "first"),
            "digest",
            spread_by="place",
        )
        return SimilarTexts(
            checkpoint_reliably(
                pairs.select(
                    sorted_ids[0].alias("doc_a"),
                    sorted_ids[1].alias("doc_b"),
                    "similarity",
                )
            ),
            checkpoint_reliably(
                members.select(
                    "doc_id",
                    coalesce("first", "place")["doc_id"].alias("representative"),
                )
            ),
        )


def _build_signature_index(
    docs: DataFrame, rule: _JaccardRule, block_bytes: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialise three tables: all screened rows, the distinct candidate texts, and the candidates' signatures."""

    def map_with_key_counts(
        rows: DataFrame,
        block_size: int,
        key_fn: Callable,
        map_fn: Callable,
        schema: str,
    ) -> DataFrame:
        blocks = scratch.table(serialize_blocks(rows, block_size))
        counter = KeyCounter(partial(key_fn, rule=rule), ShufflePlan.of(blocks))
        return counter.join(blocks, counter.count(blocks), map_fn, schema)

    rows = select_columns(docs, "doc_id", "text").select(
        "doc_id", row_hash("text"), text_bytes()
    )
    sort_key = struct(
        doc_id_sort_key().alias("order"),
        "row_hash",
        monotonically_increasing_id().alias("serial"),
        "doc_id",
    )
    screened = scratch.table(
        map_with_key_counts(
            rows, block_bytes, _Segments, _screen_candidates, _SCREENED_SCHEMA
        ).withColumn("place", sort_key)
    )

    texts = screened.filter(isnotnull("digest")).groupBy("digest")
    texts = texts.agg(
        F.min("place").alias("first"), any_value("text", True).alias("text")
    )
    texts = scratch.table(texts.withColumn("node", monotonically_increasing_id()))
    nodes = map_with_key_counts(
        texts.select("node", "text"),
        block_bytes // 2,
        _DeletionNeighbourhoods,
        _allocate_probes,
        _NODE_SCHEMA,
    )
    return screened, texts, scratch.table(nodes)


@dataclass(frozen=True)
class _JaccardRule:
    """Sets of ``words``-word shingles match if ``denominator * intersection >= numerator * union``."""

    numerator: int
    denominator: int
    words: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> _JaccardRule:
        if not 0.01 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie between 0.01 and 1, and a shingle needs at least one word."
            )
        return cls(
            *Fraction(threshold).limit_denominator(10**6).as_integer_ratio(),
            shingle_words,
        )

    def largest_partner(self, size):
        return size * self.denominator // self.numerator

    def units(self, size, other_size):
        """Return one more than the largest symmetric difference between matching sets of these sizes."""
        return (size + other_size) * (self.denominator - self.numerator) // (
            self.denominator + self.numerator
        ) + 1

    def band_starts(self, max_size: int) -> np.ndarray:
        """Return the minimum set size of each band, up to and including the first band above ``max_size``."""
        starts = [1]
        while starts[-1] <= max_size:
            starts.append(
                max(self.largest_partner(starts[-1]), starts[-1] * 11 // 10) + 1
            )
        return np.array(starts)

    def matcher(self, texts: Sequence[bytes]) -> Callable[[int, int], float | None]:
        """Build an exact similarity function. Each set is a bit mask over the unhashed shingles of all ``texts``."""
        shingle_ids, masks = {}, []
        for words in map(bytes.split, texts):
            shingles = zip(
                *(words[offset:] for offset in range(min(self.words, len(words))))
            )
            ids = [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingles
            ]
            bits = np.zeros(len(shingle_ids), bool)
            bits[ids] = True
            masks.append(
                int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
            )
        sizes = [mask.bit_count() for mask in masks]

        def compute_similarity(left: int, right: int) -> float | None:
            intersection = (masks[left] & masks[right]).bit_count()
            union = sizes[left] + sizes[right] - intersection
            return (
                intersection / union
                if intersection * self.denominator >= union * self.numerator
                else None
            )

        return compute_similarity


def _build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the per-text bounds within it."""
    words = Words(texts, lower=True)
    starts, hashes = words.ngrams(length)
    rows = words.rows[starts]
    word_counts = np.diff(words.bounds)

    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < length))
    short_hashes = hash_strings(
        words.hashes[words.bounds[row] : words.bounds[row + 1]].tobytes()
        for row in short_rows
    )
    positions = np.searchsorted(rows, short_rows)
    rows = np.insert(rows, positions, short_rows)
    hashes = np.insert(hashes, positions, short_hashes)

    is_first = np.zeros(len(hashes), bool)
    is_first[arrays.HashGroups(hashes ^ arrays.splitmix64(rows)).firsts] = True
    return hashes[is_first], np.searchsorted(rows[is_first], np.arange(len(texts) + 1))


class _Segments:
    """Segment signatures for a block's shingle sets. ``bounds`` delimits the segments of each (set, band) *entry*.

    A subset's signature is the sum of its shingle hashes plus a hash of its band and segment, so deleting a shingle
    takes a single subtraction.
    """

    weights = None

    def __init__(self, docs: pa.RecordBatch, rule: _JaccardRule):
        hashes, set_bounds = _build_shingle_sets(docs["text"], rule.words)
        self.sizes = np.diff(set_bounds)
        band_starts = rule.band_starts(int(self.sizes.max()))
        primary_bands = np.searchsorted(band_starts, self.sizes, side="right") - 1
        primary_rows = np.flatnonzero(primary_bands >= 0)
        lower_band_rows = np.flatnonzero(
            (primary_bands > 0)
            & (self.sizes <= rule.largest_partner(band_starts[primary_bands] - 1))
        )

        self.rows = np.concatenate([primary_rows, lower_band_rows])
        is_primary = np.arange(len(self.rows)) < len(primary_rows)
        bands = primary_bands[self.rows] - ~is_primary
        sizes = self.sizes[self.rows]
        band_ends = band_starts[bands + 1] - 1
        self.units = rule.units(
            sizes, np.where(is_primary, rule.largest_partner(sizes), band_ends)
        )

        # Use 25% more segments than the band's maximum unit count, so sets can skip empty and frequent segments.
        n_segments = rule.units(band_ends, rule.largest_partner(band_ends)) * 5 // 4 + 1
        self.bounds = arrays.lengths_to_bounds(n_segments)
        self.shingles = hashes[arrays.concat_ranges(set_bounds[self.rows], sizes)]
        self.segment_of = (
            self.shingles.astype(np.uint32) * np.repeat(n_segments, sizes) >> 32
        )
        self.segment_of += np.repeat(self.bounds[:-1], sizes)
        self.keys = arrays.splitmix64(arrays.concat_ranges(bands << 32, n_segments))
        np.add.at(self.keys, self.segment_of, self.shingles)


class _DeletionNeighbourhoods:
    """Signatures of all segments, followed by the signatures of their single-shingle deletions."""

    def __init__(self, docs: pa.RecordBatch, rule: _JaccardRule):
        self.segments = _Segments(docs, rule)
        deletions = (
            self.segments.keys[self.segments.segment_of] - self.segments.shingles
        )
        self.keys = np.concatenate([self.segments.keys, deletions])
        self.weights = np.repeat(
            [1, _DELETION_FLAG], [len(self.segments.keys), len(deletions)]
        )


def _screen_candidates(
    _: int, docs: pa.RecordBatch, segments: _Segments, totals: np.ndarray
) -> Iterator[Columns]:
    """Yield each row's shingle count, plus a digest of the normalised text for rows that may have a match.

    The normalised text itself is emitted only for the first row with each digest in the block.
    """
    is_candidate = arrays.row_sums(totals == 1, segments.bounds) < segments.units
    digests = [None] * len(docs)
    texts = [None] * len(docs)
    seen = set()
    for row in np.unique(segments.rows[is_candidate]).tolist():
        normalised = b" ".join(docs["text"][row].as_py().lower().split())
        digests[row] = hashlib.sha256(normalised).digest()
        texts[row] = None if digests[row] in seen else normalised
        seen.add(digests[row])
    id_columns = {"doc_id": docs["doc_id"], "row_hash": docs["row_hash"]}
    yield {**id_columns, "n_shingles": segments.sizes, "digest": digests, "text": texts}


def _allocate_probes(
    _: int, texts: pa.RecordBatch, found: _DeletionNeighbourhoods, totals: np.ndarray
) -> Iterator[Columns]:
    """Yield each text's postings and the probes for its lowest-cost units, omitting keys that cannot match.

    Posting lists for deletions are keyed by the bitwise complement of the subset's signature.
    """
    segments = found.segments
    n = len(found.segments.keys)
    deletion_counts, segment_counts = np.divmod(totals, _DELETION_FLAG)
    n_exact = segment_counts[:n] - 1
    n_supersets = deletion_counts[:n]
    n_subsets = segment_counts[n:]

    entry_ids = arrays.bounds_to_row_indices(segments.bounds)
    second_unit_costs = n_supersets + np.bincount(
        segments.segment_of, n_subsets, n
    ).astype(np.int64)
    # Sort units by cost, ensuring that a segment's second unit never precedes its first.
    unit_order = np.lexsort(
        (
            np.concatenate([n_exact, np.maximum(n_exact, second_unit_costs)]),
            np.tile(entry_ids, 2),
        )
    )
    units = np.bincount(
        unit_order[arrays.concat_ranges(2 * segments.bounds[:-1], segments.units)] % n,
        minlength=n,
    )

    # Each key comes from a segment or a deletion, and has a separate posting list for each kind of occurrence.
    is_segment = np.arange(len(totals)) < n
    units, entry_ids = (
        np.concatenate([values, values[segments.segment_of]])
        for values in (units, entry_ids)
    )
    in_segments = segment_counts > is_segment
    in_deletions = is_segment & (deletion_counts > 0)
    probes_segments = in_segments & (units > ~is_segment)
    probes_deletions = in_deletions & (units > 1)

    posting_lengths = segment_counts + deletion_counts
    max_probed_lengths = np.zeros(len(segments.rows), np.int64)
    np.maximum.at(
        max_probed_lengths,
        entry_ids,
        posting_lengths * (probes_segments | probes_deletions),
    )
    is_indexed = (in_segments | in_deletions) & (
        posting_lengths <= max_probed_lengths[entry_ids]
    )
    rows = segments.rows[entry_ids]
    keys = found.keys.view(np.int64)

    def build_key_lists(
        segment_mask: np.ndarray, deletion_mask: np.ndarray
    ) -> pa.Array:
        row_indices = np.concatenate([rows[segment_mask], rows[deletion_mask]])
        return arrays.to_list_column(
            np.concatenate([keys[segment_mask], ~keys[deletion_mask]]),
            row_indices,
            len(texts),
        )

    yield {
        "node": texts["node"],
        "postings": build_key_lists(is_indexed & is_segment, is_indexed & ~is_segment),
        "probes": build_key_lists(probes_segments, probes_deletions),
        "rank": np.bincount(rows[:n], n_exact == 0) / np.bincount(rows[:n]),
        "payload": texts["text"],
    }
