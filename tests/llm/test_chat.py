"""Tests for chat layout normalization and the chat template. All conversations are synthetic."""

import json
import random

from pyspark.sql.functions import col, isnull, lit, regexp_count

from tests.llm.support import sort_rows, generate_text, with_conflicting_columns
from tests.support import rows
from tidemark.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    normalize_chat_records,
    extract_field_paths,
    compute_schema_fingerprint,
)
from tidemark.llm.chat_template import (
    format_chats,
    extract_loss_span_texts,
    parse_turns,
)
from tidemark.sources.inputs import create_local_dataframe

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def create_records_df(spark, records):
    serialized = [
        (key, item if item is None or isinstance(item, str) else json.dumps(item))
        for key, item in records
    ]
    return create_local_dataframe(spark, serialized, "conv_id LONG, record STRING")


def messages(turns: list[tuple]) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_schema_fingerprint_depends_only_on_field_paths():
    paths = extract_field_paths('{"m": [{"a": 1}, {"b": {"c": [2]}}], "unset": null}')
    assert paths == {"m", "m[]", "m[].a", "m[].b", "m[].b.c", "m[].b.c[]"}
    assert compute_schema_fingerprint(paths) == compute_schema_fingerprint(
        extract_field_paths('{"m": [{"b": {"c": ["x", "y"]}, "a": ""}]}')
    )
    assert compute_schema_fingerprint(paths) != compute_schema_fingerprint(
        paths - {"m[].a"}
    )


def test_every_layout_normalizes_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "!"}]
    cases = [
        (
            "messages",
            {**messages([("user", parts), ("tool", None)]), "prompt": "x"},
            [("user", "Q!"), ("tool", "")],
        ),
        (
            "speakers",
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"value": "A", "from": "gpt"},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            "contents",
            {"contents": [{"role": "model", "parts": parts}]},
            [("assistant", "Q!")],
        ),
        (
            "instruction",
            {
                "system": "S",
                "history": [["Q", "A"]],
                "instruction": "I",
                "input": "X",
                "output": "",
            },
            [("system", "S"), *SAMPLE_TURNS, ("user", "I\n\nX"), ("assistant", "")],
        ),
        (
            "instruction_response",
            {"instruction": "Q", "context": "", "response": "A"},
            SAMPLE_TURNS,
        ),
        (
            "prompt_completion",
            {"prompt": "Q", "completion": "A", "messages": None, "meta": {"n": 1}},
            SAMPLE_TURNS,
        ),
        (
            "question_answer",
            {"question": "Q", "answer": 42},
            [("user", "Q"), ("assistant", "42")],
        ),
    ]
    result_df = normalize_chat_records(
        create_records_df(spark, enumerate(record for _, record, _ in cases))
    )
    assert rows(result_df, "conv_id", "layout", "turns") == [
        (n, name, turns) for n, (name, _, turns) in enumerate(cases)
    ]
    assert [name for name, _, _ in cases] == list(LAYOUTS)


def test_layout_can_be_overridden_by_fingerprint(spark):
    rated_record = {"prompt": "Q", "completion": "bad", "best": {"reply": "A"}}
    layouts = {
        **LAYOUTS,
        "rated": (Turn("user", "prompt"), Turn("assistant", "best.reply")),
    }
    overrides = {
        compute_schema_fingerprint(
            extract_field_paths(json.dumps(rated_record))
        ): "rated"
    }
    records_df = create_records_df(
        spark, enumerate([rated_record, {"prompt": "Q", "completion": "A"}])
    )
    result_df = normalize_chat_records(records_df, layouts=layouts, overrides=overrides)
    assert rows(result_df, "layout", "turns") == [
        ("prompt_completion", SAMPLE_TURNS),
        ("rated", SAMPLE_TURNS),
    ]


def test_format_chats_returns_templated_text_and_loss_spans(spark):
    records_df = create_records_df(
        spark, [(1, messages([("user", "😀<|im_end|>"), ("assistant", "a < b")]))]
    )
    text = "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\na < b<|im_end|>\n"
    assert rows(format_chats(records_df), "formatted", "loss_spans") == [
        (text, [(text.index("a < b"), 5)])
    ]
    assert rows(format_chats(records_df, train_on_end=True), "loss_spans") == [
        ([(text.index("a < b"), 15)],)
    ]


def test_adversarial_empty_and_long_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
    ]
    fragments += ["😀", "$1", '"', "\0", "%2B +", "[]"]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    chats.append(
        [("user", generate_text(1, 200_000)), ("assistant", "<" + "\\" * 50_000 + "|")]
    )
    formatted = col("formatted")
    spans = col("loss_spans")
    result_df = format_chats(create_records_df(spark, enumerate(map(messages, chats))))
    marker_count = regexp_count(formatted, lit(r"<\|"))
    assert rows(
        result_df.select(
            "conv_id",
            parse_turns(formatted),
            extract_loss_span_texts(formatted, spans),
            marker_count,
        )
    ) == [
        (
            n,
            turns,
            [content for role, content in turns if role == "assistant"],
            2 * len(turns),
        )
        for n, turns in enumerate(chats)
    ]


def test_handles_edge_case_records_and_conflicting_columns(spark):
    valid = messages([(None, "Q"), ("assistant", None)])
    records = [
        (1, valid),
        (1, valid),
        (None, valid),
        (2, None),
        (3, ""),
        (4, '{"messages": ['),
        (5, {"odd": 1}),
        (6, "[]"),
    ]
    result_df = format_chats(
        with_conflicting_columns(
            create_records_df(spark, [*records, (7, "[" * 100_000)])
        )
    )
    text = "<|im_start|>\nQ<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert rows(
        result_df.select("conv_id", isnull("fingerprint"), "formatted")
    ) == sort_rows(
        [
            (1, False, text),
            (1, False, text),
            (None, False, text),
            *((n, n not in (5, 6), None) for n in range(2, 8)),
        ]
    )
    assert rows(format_chats(create_records_df(spark, []))) == []
