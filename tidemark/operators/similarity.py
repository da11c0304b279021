"""Approximate nearest neighbour search for similar markets, avoiding an all-pairs comparison.

Uses an inverted file (IVF) index: k-means over all markets produces about sqrt(n) centroids, and
each market is assigned to the cell of its nearest centroid. Each market first probes its two nearest
cells, and the probe count doubles on every iteration. All markets in a cell stop together, once an
iteration changes few of their neighbours. Every market therefore contributes to the stopping
criterion, and poorly clustered histories get the wider search they need. Large cells are split into
blocks, all of which are searched.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tidemark.functions.numbers import floor_divide
from tidemark.functions.vectors import top_k_by_cosine
from tidemark.operators.ranking import top_n
from tidemark.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)

# Maximum number of centroids to broadcast (each has at most one entry per date). Larger sets use a block join.
BROADCAST_CELLS = 4_096

PAIRS_SCHEMA = "market_id BIGINT, neighbor_id BIGINT, similarity DOUBLE"

_VECTOR_COLUMNS = ("market_id", "day", "sentiment")


def find_similar_markets(
    index: DataFrame,
    neighbors: int = 5,
    tolerance: float = 0.1,
    passes: int = 2,
    block_rows: int = 8_192,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Return up to ``neighbors`` matches per market, ranked by cosine similarity of sentiment over all dates.

    Missing dates are treated as 0. The similarity of each returned pair is exact. A cell converges
    when doubling its probe count replaces at most a ``tolerance`` fraction of its markets' neighbours;
    the fraction still missed is then smaller than that. ``comparisons`` counts the cosine computations.
    """
    spark = index.sparkSession
    days = index.select("market_id", unix_date("obs_date").alias("day"), "sentiment")
    histories = checkpoint_to_shared_dir(_build_unit_vectors(days))
    if (num_markets := histories.count()) < 2:
        matches = _select_top_neighbors(
            spark.createDataFrame([], PAIRS_SCHEMA), neighbors
        )
    else:
        search = _NeighborSearch(
            histories, block_rows, comparisons or spark.sparkContext.accumulator(0)
        )
        matches = search.widening(
            search.centres(math.isqrt(num_markets), passes), neighbors, tolerance
        )
        log.info(
            "Each of %d markets took %d comparisons.",
            num_markets,
            search.comparisons.value // num_markets,
        )
    return matches.select("market_id", "neighbor_id", "neighbor_rank", "similarity")


def _build_unit_vectors(days: DataFrame) -> DataFrame:
    """Build a sparse, L2-normalised vector per market, stored as parallel ``day`` and ``sentiment`` arrays.

    Markets whose sentiment is always 0 are dropped.
    """
    entries = sort_array(collect_list(struct("day", "sentiment"))).alias("entries")
    vectors = days.filter("sentiment != 0").groupBy("market_id").agg(entries)

    def normalize(sum_of_squares: Column) -> Column:
        return transform(
            "entries.sentiment", lambda value: value / sqrt(sum_of_squares)
        )

    unit_vector = aggregate(
        "entries.sentiment", lit(0.0), lambda acc, value: acc + value * value, normalize
    )
    return vectors.select("market_id", "entries.day", unit_vector.alias("sentiment"))


def _select_top_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_n(
        pairs,
        ["market_id"],
        [desc("similarity"), "neighbor_id"],
        k,
        rank="neighbor_rank",
    )


class _NeighborSearch:
    """IVF search over market vectors. Centroids share their schema and use the ``market_id`` of their seed market."""

    def __init__(self, histories: DataFrame, block_rows: int, comparisons: Accumulator):
        self.histories = histories
        self.block_rows = block_rows
        self.comparisons = comparisons

    def centres(self, num_cells: int, passes: int) -> DataFrame:
        """Fit up to ``num_cells`` k-means centroids on all markets, seeded with distinct histories in hash order."""
        distinct = top_n(
            self.histories, [xxhash64("day", "sentiment")], ["market_id"], 1
        ).select(*_VECTOR_COLUMNS)
        centroids = checkpoint_to_shared_dir(
            distinct.orderBy(xxhash64("market_id")).limit(num_cells)
        )
        for _ in range(passes):
            assignments = self._probes(self.histories, centroids, 0, 1)
            days = assignments.select(
                col("cell").alias("market_id"), inline(arrays_zip("day", "sentiment"))
            )
            # Fixed-point sums are exact, so the centroids do not depend on partitioning.
            total = (
                F.sum(F.round(col("sentiment") * 2**24).cast("long"))
                .cast("double")
                .alias("sentiment")
            )
            updated = checkpoint_to_shared_dir(
                _build_unit_vectors(days.groupBy("market_id", "day").agg(total))
            )
            centroids = centroids if updated.isEmpty() else updated
        return centroids

    def widening(self, centroids: DataFrame, k: int, tolerance: float) -> DataFrame:
        """Find each market's top ``k`` neighbours, doubling the probe count until its assigned cell converges."""
        num_cells = centroids.count()
        assignments = checkpoint_to_shared_dir(
            self._probes(self.histories, centroids, 0, 1)
        )
        # Ties are broken by id, so among identical histories only the k + 1 lowest ids can be neighbours.
        candidates = checkpoint_to_shared_dir(
            top_n(assignments, [xxhash64("day", "sentiment")], ["market_id"], k + 1)
        )
        queries = assignments
        matches = None
        num_probed = 0
        while True:
            probes = checkpoint_to_shared_dir(
                self._probes(queries, centroids, num_probed, max(2, 2 * num_probed))
            )
            pairs = self._in_blocks(probes, candidates, k, num_cells).withColumn(
                "is_old", lit(False)
            )
            if matches is not None:
                pairs = pairs.unionByName(
                    matches.drop("neighbor_rank").withColumn("is_old", lit(True))
                )
            matches = checkpoint_to_shared_dir(_select_top_neighbors(pairs, k))
            num_probed = max(2, 2 * num_probed)
            if num_probed >= num_cells:
                return matches
            if num_probed > 2:
                retained = matches.groupBy("market_id").agg(
                    (count_if("is_old") / k).alias("kept")
                )
                overlap = (
                    queries.select("market_id", "cell")
                    .join(retained, "market_id", "left")
                    .fillna(0, ["kept"])
                )
                active_cells = (
                    overlap.groupBy("cell")
                    .agg(avg("kept").alias("kept"))
                    .filter(col("kept") < 1 - tolerance)
                )
                queries = checkpoint_to_shared_dir(
                    queries.join(active_cells, "cell", "left_semi")
                )
                if queries.isEmpty():
                    return matches

    def _probes(
        self, markets: DataFrame, centroids: DataFrame, first: int, last: int
    ) -> DataFrame:
        """Emit each market's vector once per ``cell`` whose zero-based similarity rank is in ``[first, last)``."""
        markets, comparisons = markets.select(*_VECTOR_COLUMNS), self.comparisons
        if centroids.count() > BROADCAST_CELLS:
            pairs = self._in_blocks(
                *(df.withColumn("cell", lit(0)) for df in (markets, centroids)),
                last,
                1,
                True,
            )
            nearest = _select_top_neighbors(pairs, last).filter(
                col("neighbor_rank") > first
            )
            return markets.join(
                nearest.select("market_id", col("neighbor_id").alias("cell")),
                "market_id",
            )
        broadcast_centroids = markets.sparkSession.sparkContext.broadcast(
            centroids.toArrow()
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                comparisons.add(len(batch) * len(broadcast_centroids.value))
                for cell in top_k_by_cosine(
                    batch, broadcast_centroids.value, last, with_itself=True
                )[0].T[first:]:
                    yield batch.append_column("cell", pa.array(cell))

        return markets.mapInArrow(
            assign_cells,
            "market_id BIGINT, day ARRAY<INT>, sentiment ARRAY<DOUBLE>, cell BIGINT",
        )

    def _in_blocks(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        num_cells: int,
        with_itself: bool = False,
    ) -> DataFrame:
        """Cross join query and candidate blocks within each cell, returning each query's top ``k`` matches per block."""
        is_candidate = col("is_member")
        comparisons = self.comparisons
        vectors = queries.select(
            *_VECTOR_COLUMNS, "cell", lit(False).alias("is_member")
        )
        vectors = vectors.union(candidates.select(*_VECTOR_COLUMNS, "cell", lit(True)))
        block_counts = vectors.groupBy("cell").agg(
            (floor_divide(count_if(~is_candidate) - 1, self.block_rows) + 1).alias(
                "seeker_blocks"
            ),
            (floor_divide(count_if(is_candidate) - 1, self.block_rows) + 1).alias(
                "member_blocks"
            ),
        )
        block_counts = block_counts.filter("seeker_blocks > 0 AND member_blocks > 0")

        def explode_block_ids(is_own_side: Column, num_blocks: Column) -> Column:
            hashed_block = array(pmod(F.hash("market_id"), num_blocks))
            return explode(
                when(is_own_side, hashed_block).otherwise(
                    sequence(lit(0), num_blocks - 1)
                )
            )

        def search_block(block: pa.Table) -> pa.Table:
            candidate_mask = block["is_member"].to_numpy()
            query_rows = block.filter(~candidate_mask)
            comparisons.add(len(query_rows) * int(candidate_mask.sum()))
            ids, cosines = top_k_by_cosine(
                query_rows, block.filter(candidate_mask), k, with_itself
            )
            matched = np.nonzero(cosines > -np.inf)
            query_ids = query_rows["market_id"].take(matched[0])
            return pa.table(
                {
                    "market_id": query_ids,
                    "neighbor_id": ids[matched],
                    "similarity": cosines[matched],
                }
            )

        return (
            vectors.join(
                (
                    broadcast(block_counts)
                    if num_cells <= BROADCAST_CELLS
                    else block_counts
                ),
                "cell",
            )
            .withColumn(
                "seeker_block", explode_block_ids(~is_candidate, col("seeker_blocks"))
            )
            .withColumn(
                "member_block", explode_block_ids(is_candidate, col("member_blocks"))
            )
            .groupBy("cell", "seeker_block", "member_block")
            .applyInArrow(search_block, PAIRS_SCHEMA)
        )
