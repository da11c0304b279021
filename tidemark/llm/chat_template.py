"""Spark expressions to render a ChatML template with a loss mask and parse it back losslessly.

A turn is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Text is escaped by adding a backslash wherever ``<`` is followed by
zero or more backslashes and ``|``. This prevents control token injection while leaving nearly all text unchanged.
Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    concat,
    instr,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tidemark.llm.chat_layouts import normalize_chat_records

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def format_chats(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    **layout_options,
) -> DataFrame:
    """Convert JSON chat records in any supported layout to training text, without a shuffle.

    Returns one row per record with its ``keys``, ``fingerprint``, ``layout``, ``formatted`` text and ``loss_spans``.
    Each span gives the zero-based ``start`` and the ``length``, in code points, of a message from ``trained_roles``.
    ``train_on_end`` extends each span to include the end marker. The formatted texts of consecutive records can be
    concatenated, so a conversation of any length can be split across records.

    An empty message still produces a turn and a zero-length span. Text and spans are NULL if the record is NULL or
    cannot be converted. Keys may be NULL or duplicated, other columns are ignored, and empty input gives empty output.
    ``layout_options`` are passed to :func:`normalize_chat_records`.
    """
    df = normalize_chat_records(records, keys, **layout_options)
    passthrough_cols = (*keys, "fingerprint", "layout")

    def encode_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
        is_trained = turn["role"].isin(*trained_roles)
        return struct(
            header.alias("head"),
            escape(turn["text"]).alias("body"),
            is_trained.alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = struct(
            start.alias("start"),
            (length + train_on_end * len(TURN_END)).alias("length"),
        )
        spans = when(turn["is_trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + len(TURN_END) + 1).alias("end"), spans.alias("spans")
        )

    df = df.select(*passthrough_cols, transform("turns", encode_turn).alias("turns"))
    texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(f"{TURN_END}\n"))
    )
    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    spans = aggregate("turns", initial, accumulate_spans)["spans"]
    return df.select(
        *passthrough_cols,
        array_join(texts, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        line_end = instr(raw_turn, "\n")
        text = substr(
            raw_turn, line_end + 1, F.length(raw_turn) - line_end - len(TURN_END) - 1
        )
        role = url_decode(substring_index(raw_turn, "\n", 1))
        return struct(role.alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
