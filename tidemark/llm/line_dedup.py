"""Fuzzy line deduplication: keep only the first occurrence in each connected component of similar lines in a corpus.

Lines are normalised and deduplicated into distinct *forms*. Two forms match if their edit similarity meets a threshold.
A cheap first pass links near-duplicates using blocking keys: forms whose SimHashes match in enough blocks, or whose
texts match in five of six parts. Keys are counted up front, so only the few forms that share a key are joined. An exact
search (``edit_join``) then finds all remaining edges between components.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from tidemark.llm import arrays, fuzzy
from tidemark.llm.blocks import (
    BLOCK_BYTES,
    serialize_blocks,
    deserialize_block,
    cogroup_blocks,
)
from tidemark.llm.documents import (
    doc_id_sort_key,
    select_columns,
    row_hash,
    text_or_empty,
)
from tidemark.llm.edit_join import find_edit_distance_edges
from tidemark.llm.graph import connected_components
from tidemark.llm.linkage import find_connected_components
from tidemark.llm.scratch import ScratchSpace, checkpoint_reliably, scratch_space
from tidemark.llm.tally import ShufflePlan, KeyCounter
from tidemark.llm.tasks import Columns, map_batches, iter_rows
from tidemark.llm.words import hash_strings

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_IGNORED_BYTES = (string.punctuation + string.whitespace.replace("\n", "")).encode()

# A line is identified by its block and its ``index`` within that block. Its blocking keys derive from ``sketch`` alone.
_LINE_SCHEMA = "digest LONG, sketch BINARY, order LONG, row_hash LONG, block LONG, index INT, copies LONG"
_SKETCH_DTYPE = np.dtype(
    [("simhash", "<u8", 2), ("length", "<u4"), ("gapped", "<u4", (2, fuzzy.GAP_PARTS))]
)
_POSITION_COLUMNS = ("order", "row_hash", "block", "index")
_NORMALISED_LINE_SCHEMA = "node LONG, order LONG, row_hash LONG, block LONG, index INT"
_CANDIDATE_SCHEMA = (
    "block LONG, index INT, node LONG, rank DOUBLE, postings ARRAY<LONG>"
)
_NODE_SCHEMA = "node LONG, rank DOUBLE, postings ARRAY<LONG>, payload BINARY"
_TEXT_SCHEMA = "component LONG, length INT, text STRING"
_RESULT_SCHEMA = "doc_id LONG, n_lines LONG, removed_lines ARRAY<INT>, text BINARY"


@dataclass(frozen=True)
class LineMatchRules:
    """Settings that determine when two lines are near-duplicates.

    Normalisation lowercases a line, replaces every digit with 0, and strips ASCII punctuation and whitespace. Lines
    that become empty are treated as formatting and kept. Any other two lines, however short, match if
    ``1 - edit_distance / max_length`` is at least ``min_similarity``.

    The first pass compares lines whose SimHashes match in ``agreeing_blocks`` out of ``blocks`` blocks. These two
    settings affect performance but never the result.
    """

    min_similarity: float = 0.8
    blocks: int = 8
    agreeing_blocks: int = 2

    def __post_init__(self):
        if not 0 < self.agreeing_blocks <= self.blocks <= 64:
            raise ValueError("Need 0 < agreeing_blocks <= blocks <= 64.")

    @cached_property
    def masks(self) -> list[int]:
        return fuzzy.pigeonhole_masks(self.blocks, self.agreeing_blocks)

    def matcher(self, payloads: Sequence[bytes]) -> Callable[[int, int], float | None]:
        """Build a similarity function over forms, each encoded as its text, a newline and its shared blocking keys.

        If the greedy alignment already proves a match, its lower bound is returned instead of the exact similarity.
        """
        parts = [payload.partition(b"\n") for payload in payloads]
        forms = [text.decode() for text, _, _ in parts]
        keys = [
            set(np.frombuffer(key_bytes, "<u8").tolist()) for _, _, key_bytes in parts
        ]

        def compute_similarity(left: int, right: int) -> float | None:
            if keys[left].isdisjoint(keys[right]):
                return None
            min_len, max_len = sorted((len(forms[left]), len(forms[right])))
            if min_len / max_len < self.min_similarity:
                return None
            for distance_fn in (fuzzy.edit_bound, fuzzy.edit_distance):
                if (
                    similarity := (max_len - distance_fn(forms[left], forms[right]))
                    / max_len
                ) >= self.min_similarity:
                    return similarity
            return None

        return compute_similarity


def remove_repeated_lines(
    docs: DataFrame,
    rules: LineMatchRules = LineMatchRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``\\n``-delimited line that matches an earlier line under ``rules``, directly or transitively.

    Lines are ordered by ``doc_id`` and then by position in the text. Returns one row per input row: ``doc_id``,
    ``n_lines``, ``removed_lines`` (zero-based line numbers) and the deduplicated ``text``.

    A NULL or empty text counts as one empty line and is kept. NULL IDs sort last, and ties are broken by a hash of the
    text. Among duplicate rows, only one keeps its lines. Lines are compared in full, regardless of length. Invalid
    UTF-8 is replaced with U+FFFD. Other columns are ignored, and empty input produces empty output.
    """
    text = make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    rows = select_columns(docs, "doc_id", "text").select(
        "doc_id", doc_id_sort_key().alias("order"), row_hash("text"), text
    )
    blocks = checkpoint_reliably(serialize_blocks(rows, block_bytes))

    def summarise_blocks(batches):
        return (
            _summarise_distinct_lines(block_id, deserialize_block(content))
            for block_id, content in iter_rows(batches, at_once=1)
        )

    def extract_positions(batches):
        for _, content in iter_rows(batches, at_once=1):
            form_batch = deserialize_block(content)
            yield {name: form_batch[name] for name in ("node", *_POSITION_COLUMNS)}

    with scratch_space(docs.sparkSession) as scratch:
        distinct_lines = map_batches(blocks, summarise_blocks, _LINE_SCHEMA).groupBy(
            "digest", "sketch"
        )
        distinct_lines = distinct_lines.agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("first"),
            (1 / F.sum("copies")).alias("rank"),
        )
        node_id = monotonically_increasing_id().alias("node")
        form_blocks = scratch.table(
            serialize_blocks(
                distinct_lines.select(node_id, "sketch", "rank", "first.*")
            )
        )

        initial_components = find_connected_components(
            _find_candidate_nodes(form_blocks, blocks, rules, scratch),
            rules.matcher,
            scratch,
        )
        forms = map_batches(
            form_blocks, extract_positions, _NORMALISED_LINE_SCHEMA
        ).select("node", struct(*_POSITION_COLUMNS).alias("first"))
        edges = find_edit_distance_edges(
            scratch.table(_get_form_texts(forms, initial_components, blocks)),
            rules.min_similarity,
            scratch,
        )
        components = connected_components(edges.union(initial_components), scratch)
        representatives = (
            forms.join(components, "node")
            .groupBy("component")
            .agg(F.min("first").alias("first"))
        )
        retained = (
            forms.join(components, "node", "left_anti")
            .select("first")
            .union(representatives.select("first"))
        )
        retained = checkpoint_reliably(
            retained.groupBy("first.block").agg(
                collect_list("first.index").alias("indexes")
            )
        )
    deduplicated = cogroup_blocks(blocks, retained, _rebuild_documents, _RESULT_SCHEMA)
    return deduplicated.withColumn("text", col("text").cast("string"))


def _split_lines(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of all lines in ``texts``, and the per-text bounds within it."""
    lines = [text.split(b"\n") for text in texts.to_pylist()]
    return list(chain.from_iterable(lines)), arrays.lengths_to_bounds(
        [len(doc_lines) for doc_lines in lines]
    )


def _normalise_lines(lines: list[bytes]) -> list[bytes]:
    stripped = pa.array(
        [line.translate(_DIGITS_TO_ZERO, _IGNORED_BYTES) for line in lines], pa.binary()
    )
    return (
        pc.utf8_lower(stripped.view(pa.string()))
        .view(pa.binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _summarise_distinct_lines(block_id: int, docs: pa.RecordBatch) -> Columns:
    """Return the digest, sketch, first position and occurrence count (``copies``) of each form in a block."""
    lines, bounds = _split_lines(docs["text"])
    forms, rows = _normalise_lines(lines), arrays.bounds_to_row_indices(bounds)
    indexes = np.flatnonzero(np.fromiter(map(len, forms), np.int64))
    indexes = indexes[
        np.lexsort(
            [docs[name].to_numpy()[rows[indexes]] for name in ("row_hash", "order")]
        )
    ]
    first_index_by_form: dict[bytes, int] = {}
    first_indexes = np.fromiter(
        (
            first_index_by_form.setdefault(forms[index], index)
            for index in indexes.tolist()
        ),
        np.int64,
    )
    indexes, counts = np.unique(first_indexes, return_counts=True)
    forms, rows = [forms[index] for index in indexes.tolist()], rows[indexes]
    sketches = np.empty(len(forms), _SKETCH_DTYPE)
    texts = [form.decode() for form in forms]
    padded = [form.ljust(fuzzy.SHINGLE_BYTES) for form in forms]
    sketches["simhash"], sketches["gapped"] = fuzzy.simhashes(
        padded
    ), fuzzy.gapped_hashes(texts)
    sketches["length"] = [len(text) for text in texts]
    return {
        "digest": hash_strings(forms).view(np.int64),
        "sketch": arrays.to_binary_column(
            sketches.view(np.uint8), np.arange(len(forms) + 1) * _SKETCH_DTYPE.itemsize
        ),
        "order": docs["order"].take(rows),
        "row_hash": docs["row_hash"].take(rows),
        "block": np.full(len(forms), block_id),
        "index": indexes,
        "copies": counts,
    }


class _BlockKeys:
    """Blocking keys for each form: one per SimHash pigeonhole mask and one per gapped hash."""

    weights = None

    def __init__(self, forms: pa.RecordBatch, masks: list[int]):
        sketches = arrays.flatten_to_bytes(forms["sketch"])[0].view(_SKETCH_DTYPE)
        simhash_keys = arrays.splitmix64(np.arange(len(masks)))
        for word, word_masks in zip(
            (1, 0), np.array([divmod(mask, 2**64) for mask in masks], np.uint64).T
        ):
            simhash_keys = arrays.splitmix64(
                simhash_keys ^ sketches["simhash"][:, word, None] & word_masks
            )
        gap_ids = fuzzy.length_bands(sketches["length"])[
            :, :, None
        ] * fuzzy.GAP_PARTS + np.arange(fuzzy.GAP_PARTS)
        gapped_keys = arrays.splitmix64(gap_ids << 32 | sketches["gapped"]).reshape(
            len(forms), -1
        )
        self.per_form = len(masks) + gapped_keys.shape[1]
        self.keys = np.hstack([simhash_keys, gapped_keys]).ravel()


def _find_candidate_nodes(
    form_blocks: DataFrame,
    blocks: DataFrame,
    rules: LineMatchRules,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a materialised node table of the forms that share a blocking key with another form."""

    def select_candidates(
        _: int, rows: pa.RecordBatch, block_keys: _BlockKeys, key_counts: np.ndarray
    ) -> Iterator[Columns]:
        shared_indexes = np.flatnonzero(key_counts > 1)
        candidate_rows, posting_rows = np.unique(
            shared_indexes // block_keys.per_form, return_inverse=True
        )
        postings = arrays.to_list_column(
            block_keys.keys[shared_indexes].view(np.int64),
            posting_rows,
            len(candidate_rows),
        )
        yield {
            **{
                name: rows[name].take(candidate_rows)
                for name in ("block", "index", "node", "rank")
            },
            "postings": postings,
        }

    def attach_payloads(
        _: int, docs: pa.RecordBatch, candidates: pa.Table
    ) -> Iterator[Columns]:
        lines, _ = _split_lines(docs["text"])
        texts = _normalise_lines(
            [lines[index] for index in candidates["index"].to_numpy()]
        )
        key_bytes = (
            np.array(postings, "<i8").tobytes()
            for postings in candidates["postings"].to_pylist()
        )
        payloads = list(map(b"\n".join, zip(texts, key_bytes)))
        yield {
            **{name: candidates[name] for name in ("node", "rank", "postings")},
            "payload": payloads,
        }

    counter = KeyCounter(
        partial(_BlockKeys, masks=rules.masks), ShufflePlan.of(form_blocks)
    )
    candidates = counter.join(
        form_blocks, counter.count(form_blocks), select_candidates, _CANDIDATE_SCHEMA
    )
    return scratch.table(
        cogroup_blocks(blocks, candidates, attach_payloads, _NODE_SCHEMA)
    ).withColumn("probes", col("postings"))


def _get_form_texts(
    forms: DataFrame, components: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return each form's text and component. Forms missing from ``components`` default to their own node ID."""

    def fetch_texts(
        _: int, docs: pa.RecordBatch, positions: pa.Table
    ) -> Iterator[Columns]:
        lines, _ = _split_lines(docs["text"])
        texts = [
            form.decode()
            for form in _normalise_lines(
                [lines[index] for index in positions["index"].to_numpy()]
            )
        ]
        yield {
            "component": positions["component"],
            "length": list(map(len, texts)),
            "text": texts,
        }

    component = coalesce("component", "node").alias("component")
    positions = forms.join(components, "node", "left").select(
        "first.block", "first.index", component
    )
    return cogroup_blocks(blocks, positions, fetch_texts, _TEXT_SCHEMA)


def _rebuild_documents(
    _: int, docs: pa.RecordBatch, staying: pa.Table
) -> Iterator[Columns]:
    lines, bounds = _split_lines(docs["text"])
    keep_mask = np.zeros(len(lines), bool)
    keep_mask[staying["indexes"].combine_chunks().flatten().to_numpy()] = True
    keep_mask[~keep_mask] = [
        not form for form in _normalise_lines(list(compress(lines, ~keep_mask)))
    ]
    removed = np.flatnonzero(~keep_mask)
    keep_flags = keep_mask.tolist()
    rows = arrays.bounds_to_row_indices(bounds)[removed]
    yield {
        "doc_id": docs["doc_id"],
        "n_lines": np.diff(bounds),
        "removed_lines": arrays.to_list_column(removed - bounds[rows], rows, len(docs)),
        "text": [
            b"\n".join(compress(lines[start:end], keep_flags[start:end]))
            for start, end in pairwise(bounds.tolist())
        ],
    }
