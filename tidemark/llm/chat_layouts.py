"""Normalize chat records from different JSON layouts into canonical turns, detecting the layout by schema fingerprint.

A path identifies a nested field, with ``[]`` for array elements: ``messages[].content``. A record's fingerprint
is the hash of all its non-null paths. Each distinct fingerprint is matched to a layout once.
Layouts are declarative, and the conversion is built from them as a Spark expression.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    nullif,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tidemark.llm.documents import select_columns
from tidemark.llm.tasks import ship_package_to_executors

# Aliases that datasets use for the canonical roles. Unlisted roles are left unchanged.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in path.split(".")), data_type
    )


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. ``appended`` names a field that, if non-empty, is appended after a blank line."""

    role: str
    path: str
    appended: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path)
        if self.appended:
            text = concat_ws(
                "\n\n", text, nullif(_get_variant_field(record, self.appended), lit(""))
            )
        turns = array(_make_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """An array of messages, each with a role field. The text may also be an array of parts, each with a ``part_text`` field."""

    path: str
    role: str
    text: str
    part_text: str | None = None
    aliases: Mapping[str, str] | None = None

    def paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.aliases:
                alias_map = map_from_arrays(
                    lit(list(self.aliases)), lit(list(self.aliases.values()))
                )
                role = coalesce(try_element_at(alias_map, role), role)
            if self.part_text:
                parts = transform(
                    _get_variant_field(message, self.text, "array<variant>"),
                    lambda part: _get_variant_field(part, self.part_text),
                )
                text = coalesce(array_join(parts, ""), text)
            return _make_turn_struct(role, text)

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), message_to_turn
        )


@dataclass(frozen=True)
class Exchanges:
    """Optional chat history, stored as an array of ``[question, answer]`` pairs."""

    path: str

    def paths(self) -> set[str]:
        return set()

    def turns(self, record: Column) -> Column:
        def pair_to_turns(pair: Column) -> Column:
            return array(
                _make_turn_struct(lit("user"), get(pair, 0)),
                _make_turn_struct(lit("assistant"), get(pair, 1)),
            )

        pairs = coalesce(
            _get_variant_field(record, self.path, "array<array<string>>"),
            array().cast("array<array<string>>"),
        )
        return flatten(transform(pairs, pair_to_turns))


Layout = Sequence[Turn | Messages | Exchanges]

_SYSTEM = Turn("system", "system", optional=True)

# Order matters: a record matches the first layout whose required paths are all present.
LAYOUTS: dict[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", "role", "content", part_text="text")),
    "speakers": (
        _SYSTEM,
        Messages("conversations", "from", "value", aliases=ROLE_ALIASES),
    ),
    "contents": (
        Turn("system", "system_instruction.text", optional=True),
        Messages("contents", "role", "parts", part_text="text", aliases=ROLE_ALIASES),
    ),
    "instruction": (
        _SYSTEM,
        Exchanges("history"),
        Turn("user", "instruction", appended="input"),
        Turn("assistant", "output"),
    ),
    "instruction_response": (
        _SYSTEM,
        Turn("user", "instruction", appended="context"),
        Turn("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ),
    "question_answer": (_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")),
}

_DETECTED_LAYOUT_TYPE = pa.struct(
    [("fingerprint", pa.string()), ("layout", pa.string())]
)


def normalize_chat_records(
    records: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    layouts: Mapping[str, Layout] = LAYOUTS,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert the JSON in the ``record`` column to canonical turns, without a shuffle.

    Returns one row per record with its ``keys``, ``fingerprint``, ``layout``, and ``turns`` of ``role`` and ``text``.
    ``overrides`` maps fingerprints to layout names and takes precedence over layout detection.

    Records that match no layout have NULL layout and turns; count them by fingerprint to find unsupported schemas.
    NULL records and invalid JSON also have a NULL fingerprint. A NULL or missing role or text in a message becomes an
    empty string. Keys are only passed through, so they may be NULL or duplicated. Other columns are ignored, and
    empty input produces an empty result.
    """
    overrides = dict(overrides or {})
    if unknown := set(overrides.values()) - set(layouts):
        raise ValueError(f"Unknown layouts: {sorted(unknown)}")
    required_paths = {
        name: set().union(*(step.paths() for step in layout))
        for name, layout in layouts.items()
    }
    ship_package_to_executors(records.sparkSession)

    @arrow_udf("fingerprint STRING, layout STRING")
    def detect_layouts(batch: pa.Array) -> pa.Array:
        @cache
        def resolve_layout(
            paths: frozenset[str] | None,
        ) -> tuple[str | None, str | None]:
            if paths is None:
                return None, None
            matched_layout = next(
                (
                    name
                    for name, required in required_paths.items()
                    if required <= paths
                ),
                None,
            )
            return (fingerprint := compute_schema_fingerprint(paths)), overrides.get(
                fingerprint, matched_layout
            )

        return pa.array(
            [resolve_layout(extract_field_paths(record.as_py())) for record in batch],
            _DETECTED_LAYOUT_TYPE,
        )

    record = col("record").cast("string")
    parsed_columns = detect_layouts(record.cast("binary")).alias(
        "shape"
    ), try_parse_json(record).alias("value")
    turns = lit(None).cast("array<struct<role: string, text: string>>")
    for name, layout in layouts.items():
        layout_turns = concat(*(step.turns(col("value")) for step in layout))
        turns = when(
            (col("shape.layout") == name) & isnotnull("value"), layout_turns
        ).otherwise(turns)
    return (
        select_columns(records, *keys, "record")
        .select(*keys, *parsed_columns)
        .select(*keys, "shape.*", turns.alias("turns"))
    )


def extract_field_paths(record: str | bytes | None) -> frozenset[str] | None:
    """Return the paths of all non-null fields in a JSON record, or None if it cannot be parsed."""

    def walk(value, path: str) -> Iterator[str]:
        if value is not None and path:
            yield path
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")

    try:
        return frozenset(walk(json.loads(record or ""), ""))
    except (ValueError, RecursionError):
        return None


def compute_schema_fingerprint(paths: frozenset[str]) -> str:
    """Return a 16-digit hex hash of the field paths, independent of values and field order."""
    return hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[:16]
