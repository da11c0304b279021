"""Dense matrix products over blocks of vectors, where one BLAS call replaces millions of pairwise row comparisons."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.functions.matrices import register_module_by_value

# Matrix products are computed in chunks of this many rows to bound memory usage.
SLICE_ROWS = 256

ListColumn = pa.Array | pa.ChunkedArray
# Sparse unit vectors: a ``market_id``, and the parallel lists ``day`` and ``sentiment``.
VectorBatch = pa.Table | pa.RecordBatch


def to_matrix(points: ListColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _to_dense_matrix(vectors: VectorBatch, sorted_days: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one column per day in ``sorted_days``. Other days are dropped."""
    days, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("day", "sentiment")
    )
    row_indices = np.arange(len(vectors)).repeat(
        pc.list_value_length(vectors["day"]).to_numpy()
    )
    matrix = np.zeros((len(vectors), len(sorted_days)))
    day_mask = np.isin(days, sorted_days)
    matrix[row_indices[day_mask], np.searchsorted(sorted_days, days[day_mask])] = (
        values[day_mask]
    )
    return matrix


def top_k_by_cosine(
    queries: VectorBatch, candidates: VectorBatch, k: int, with_itself: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and cosine similarities of the ``k`` nearest ``candidates``, one row per vector in ``queries``.

    Similarities are rounded so that identical vectors tie exactly, and ties go to the lower id. Unless
    ``with_itself`` is set, a query's similarity to a candidate with the same id is negative infinity.
    """
    candidates = candidates.sort_by("market_id")
    candidate_ids = candidates["market_id"].to_numpy()
    sorted_days = np.unique(pc.list_flatten(candidates["day"]))
    candidate_matrix = _to_dense_matrix(candidates, sorted_days).T
    shape = len(queries), min(k, len(candidates))
    top_ids = np.empty(shape, np.int64)
    top_similarities = np.empty(shape)
    for start in range(0, len(queries), SLICE_ROWS):
        chunk = queries.slice(start, SLICE_ROWS)
        row_slice = slice(start, start + SLICE_ROWS)
        similarities = (_to_dense_matrix(chunk, sorted_days) @ candidate_matrix).round(
            12
        )
        if not with_itself:
            similarities[chunk["market_id"].to_numpy()[:, None] == candidate_ids] = (
                -np.inf
            )
        for rank in range(shape[1]):
            best_idx = np.arange(len(chunk)), similarities.argmax(axis=1)
            top_ids[row_slice, rank], top_similarities[row_slice, rank] = (
                candidate_ids[best_idx[1]],
                similarities[best_idx],
            )
            similarities[best_idx] = -np.inf
    return top_ids, top_similarities


register_module_by_value(__name__)
