"""Exact similarity self-join for texts whose edit similarity meets a threshold.

A text with a budget of k edits is split into segments. Each edit affects at most one segment, so all but k appear
unchanged in any similar text, at about the same offset from its midpoint. At a threshold such as 0.8, segments are only
a few characters long and too common to use as join keys. Instead, ``edit_screen`` counts missing segments tile by tile
for all pairs with compatible lengths and character counts, and the few pairs missing at most k are verified. Tile size
is bounded, but the cost is quadratic in the number of tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidemark.llm import fuzzy
from tidemark.llm.edit_screen import CandidateFilter
from tidemark.llm.joins import broadcast_or_salted_join
from tidemark.llm.scratch import ScratchSpace
from tidemark.llm.tasks import map_batches

TILE_CHARACTERS = 1 << 23
TILE_TEXTS = 32768

# Texts in a tile are padded to the same length, so each tile covers a band of lengths within this ratio.
_BAND_RATIO = 1.12
# Above this length the candidate filter gets less selective, so tiles shrink by up to this factor.
_LONG_TEXT, _MOST_SHRINKING = 2048, 8
# Maximum number of pairs per prefix filter batch.
_MAX_BATCH_PAIRS = 4096
# The prefix filter pays off with at least one pair per this many characters. Above this length it uses too much memory.
_CHARACTERS_PER_PAIR, _LONGEST_BATCHED = 16, 8192

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# A tile's texts and their component ids.
_Members = tuple[np.ndarray, np.ndarray]


def find_edit_distance_edges(
    texts: DataFrame, min_similarity: float, scratch: ScratchSpace
) -> DataFrame:
    """Return a materialized table of edges ``a``-``b``, sufficient to connect all components with similar texts.

    ``texts`` is a materialized table of distinct, non-empty ``text`` values, each with its ``length`` in characters
    and its current ``component``.
    """

    def compare_tiles(batches):
        current_tile = None
        for batch in batches:
            for tile, query_members, target_members, is_same in zip(*batch.columns):
                if tile.as_py() != current_tile:
                    current_tile = tile.as_py()
                    query = _unpack_members(query_members)
                    lengths = (
                        query_members.values.field("length").to_numpy().astype(np.int64)
                    )
                    candidate_filter = CandidateFilter(
                        query[0], allowed_edits(lengths, min_similarity)
                    )
                if edges := list(
                    _find_edges_in_cell(
                        candidate_filter,
                        query,
                        query if is_same.as_py() else _unpack_members(target_members),
                    )
                ):
                    yield dict(zip("ab", zip(*edges)))

    tiles = scratch.table(_build_tiles(texts, scratch))
    target_tiles = tiles.toDF(*(f"their_{name}" for name in tiles.columns))
    join_condition = (col("tile") >= col("their_tile")) & (
        col("their_longest") / col("shortest") >= min_similarity
    )
    # A Cartesian product rereads the materialized tiles; a shuffle would write a copy of each tile for every pairing.
    tile_pairs = tiles.join(target_tiles.hint("shuffle_replicate_nl"), join_condition)
    tile_pairs = tile_pairs.select(
        "tile",
        "members",
        "their_members",
        (col("tile") == col("their_tile")).alias("is_same"),
    )
    with _limit_arrow_batch_size(texts.sparkSession):
        return scratch.table(map_batches(tile_pairs, compare_tiles, "a LONG, b LONG"))


def allowed_edits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return, for each text length, the maximum edit distance to a similar text of equal or shorter length."""
    edits = np.rint(lengths * (1 - min_similarity)).astype(np.int64)
    return edits - ((lengths - edits) / lengths < min_similarity)


def candidate_pair_mask(
    query_texts: list[str], target_texts: list[str], edits: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking every pair within its query text's ``edits``, with few false positives."""
    candidate_filter = CandidateFilter(query_texts, edits)
    mask = np.zeros((len(query_texts), len(target_texts)), bool)
    tile = candidate_filter.tile(target_texts)
    for rows, panel in candidate_filter.panels(tile):
        if len(rows):
            for matched_rows, strip, passed in candidate_filter.by_segments(
                rows, tile, panel
            ):
                mask[np.ix_(matched_rows, strip)] = passed
    return mask


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to one full tile pair, since the JVM and Python each hold several copies of a batch."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, TILE_CHARACTERS)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _build_tiles(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per ``tile``, with ``members`` sorted by length. Later tiles never contain shorter texts."""
    shrink_factor = least(
        greatest(col("length") / _LONG_TEXT, lit(1)), lit(_MOST_SHRINKING)
    )
    load = least(
        greatest(shrink_factor * col("length") / TILE_CHARACTERS, lit(1 / TILE_TEXTS)),
        lit(1),
    )
    length_stats = texts.groupBy("length").agg(F.sum(load).alias("load"))
    length_stats = length_stats.withColumn("band", floor(log(_BAND_RATIO, "length")))
    preceding_load = F.sum("load").over(
        Window.partitionBy("band")
        .orderBy("length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    length_stats = scratch.table(
        length_stats.withColumn("before", coalesce(preceding_load, lit(0)))
    )

    hash_fraction = pmod(xxhash64("text"), lit(2**30)) / 2**30
    tile = struct(
        "band", floor(col("before") + hash_fraction * col("load")).alias("part")
    ).alias("tile")
    members = sort_array(collect_list(struct("length", "component", "text"))).alias(
        "members"
    )
    tiles = broadcast_or_salted_join(
        texts, length_stats, "length", spread_by="text"
    ).groupBy(tile)
    return tiles.agg(
        F.min("length").alias("shortest"), F.max("length").alias("longest"), members
    )


def _unpack_members(members: pa.ListScalar) -> _Members:
    return members.values.field("text").to_numpy(zero_copy_only=False), np.array(
        members.values.field("component")
    )


def _find_edges_in_cell(
    candidate_filter: CandidateFilter, query: _Members, target: _Members
) -> Iterator[tuple[int, int]]:
    """Yield component edges from ``query`` texts, held by ``candidate_filter``, to similar earlier ``target`` texts."""
    (query_texts, query_components), (target_texts, target_components) = query, target
    components = np.concatenate(
        [target_components]
        if query is target
        else [target_components, query_components]
    )
    query_components, target_components = (
        components[-len(query_texts) :],
        components[: len(target_texts)],
    )
    tile = candidate_filter.tile(target_texts)
    min_lengths = candidate_filter.ours.lengths - candidate_filter.edits

    def iter_candidate_pairs() -> Iterator[np.ndarray]:
        for rows, panel in candidate_filter.panels(tile):
            panel_components = target_components[panel]
            is_candidate = candidate_filter.edits[rows] > 0
            if panel_components.min() == panel_components.max():
                is_candidate &= query_components[rows] != panel_components[0]
            if query is target:
                is_candidate &= rows > panel[0]
            if not is_candidate.any():
                continue
            for matched_rows, strip, passed in candidate_filter.by_segments(
                rows[is_candidate], tile, panel
            ):
                passed &= (
                    query_components[matched_rows, None] != target_components[strip]
                )
                passed &= min_lengths[matched_rows, None] <= tile.lengths[strip]
                if query is target:
                    passed &= matched_rows[:, None] > strip
                row_idx, col_idx = np.divmod(np.flatnonzero(passed), len(strip))
                yield np.stack([matched_rows[row_idx], strip[col_idx]])

    for pairs in _rebatch_pairs(iter_candidate_pairs()):
        pairs = pairs[:, query_components[pairs[0]] != target_components[pairs[1]]]
        if candidate_filter.ours.lengths.max() <= min(
            pairs.shape[1] * _CHARACTERS_PER_PAIR, _LONGEST_BATCHED
        ):
            pairs = pairs[:, candidate_filter.by_prefixes(pairs[0], tile, pairs[1])]
        for query_row, target_row in pairs.T.tolist():
            src = int(query_components[query_row])
            dst = int(target_components[target_row])
            if src != dst and fuzzy.within_edits(
                query_texts[query_row],
                target_texts[target_row],
                int(candidate_filter.edits[query_row]),
            ):
                components[components == src] = dst
                yield src, dst


def _rebatch_pairs(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup the pairs in ``parts``, one per column, into full batches followed by the remainder."""
    buffer = np.empty((2, 0), np.int64)
    for part in parts:
        buffer = np.hstack([buffer, part])
        while buffer.shape[1] >= _MAX_BATCH_PAIRS:
            yield buffer[:, :_MAX_BATCH_PAIRS]
            buffer = buffer[:, _MAX_BATCH_PAIRS:]
    yield buffer
