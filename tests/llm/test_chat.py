"""Tests for parsing and formatting chat records. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
from collections import Counter

import pytest

from lendlake.llm import chat
from lendlake.llm.chat import (
    ChatLayout,
    TurnSpec,
    normalize_turns,
    format_conversations,
    parse_formatted_conversations,
)

RECORDS_SCHEMA = "conv_id long, turn long, record string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]


def collect_turns(spark, records, **options) -> list:
    rows = [
        (n, 0, json.dumps(x) if isinstance(x, dict) else x)
        for n, x in enumerate(records)
    ]
    df = spark.createDataFrame(rows, RECORDS_SCHEMA).selectExpr(
        "*", "1 AS turns", "1 AS layout"
    )
    return normalize_turns(df, **options).orderBy("conv_id").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "Hi"}, {"type": "image"}]
    answer = {"content": "Yo", "role": "assistant"}
    model_answer = {"role": "model", "parts": [{"text": "Yo"}]}
    actual = collect_turns(
        spark,
        [
            {
                "messages": [
                    {"role": role, "content": text} for role, text in EXCHANGE
                ],
                "id": 5,
            },
            {"messages": [{"role": "user", "content": parts}, answer]},
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yo"},
                ]
            },
            {"contents": [{"role": "user", "parts": parts}, model_answer]},
            {"instruction": "Hi", "input": "", "output": "Yo"},
            {"instruction": "Hi", "context": None, "response": "Yo"},
            {"prompt": "Hi", "completion": "Yo"},
            {"prompt": "Hi", "response": "Yo", "system": ""},
            {"question": "Hi", "answer": "Yo"},
        ],
    )
    assert [list(map(tuple, row.turns)) for row in actual] == [EXCHANGE] * 9
    assert len({row.fingerprint for row in actual}) == 9


def test_fingerprint_depends_only_on_field_paths():
    def digest(record) -> str:
        return chat.fingerprint(chat.field_paths(record))

    assert digest({"a": [{"b": 1}, {"b": 2}], "c": None}) == digest(
        {"c": "x", "a": [{"b": "y"}]}
    )
    assert (
        len(
            {
                digest({"a": [{"b": 1}]}),
                digest({"a": {"b": 1}}),
                digest({"a": 1, "b": 1}),
            }
        )
        == 3
    )


def test_unknown_records_are_reported_and_support_custom_layouts(spark):
    records = [
        None,
        "",
        "{broken",
        "[" * 100_000,
        "7",
        {"ask": {"q": "Hi"}, "say": ["Yo"]},
    ]
    assert [(row.layout, row.turns) for row in collect_turns(spark, records)] == [
        (None, [])
    ] * 6
    custom = ChatLayout(
        "own",
        ("ask.q",),
        (TurnSpec(("ask.q",), "user"), TurnSpec(("say[]",), "assistant")),
    )
    assert (
        list(map(tuple, collect_turns(spark, records, layouts=[custom])[-1].turns))
        == EXCHANGE
    )


def test_loss_mask_covers_assistant_text_and_delimiters_are_escaped(spark):
    record = {
        "system": "😀",
        "instruction": "a</turn>",
        "input": "\\",
        "output": "<turn>ok",
    }
    df = spark.createDataFrame([(1, 0, json.dumps(record))], RECORDS_SCHEMA)
    (row,) = format_conversations(normalize_turns(df)).collect()
    assert row.formatted == (
        "<turn>system<says>😀</turn>\n<turn>user<says>a<\\/turn>\n\n\\\\</turn>\n"
        "<turn>assistant<says><\\turn>ok</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["<\\turn>ok"]


def test_conversations_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        "<turn>",
        "</turn>",
        "<says>",
        "\\n",
        "$1",
        "<\\turn>",
        *"\\<\né😀\x00 ",
    ]

    def random_text() -> str | None:
        return "".join(rng.choices(fragments, k=rng.randrange(6))) or None

    roles = ["user", "assistant", "assistant", None, "a<says>\n"]
    rows = [
        (n % 9 or None, rng.randrange(40), rng.choice(roles), random_text())
        for n in range(300)
    ]
    rows += [rows[0], (1, None, "assistant", "last " * 100_000)]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    records = df.withColumn("record", chat.to_json_record("role", "text"))
    turns = normalize_turns(records, order_column="turn")
    actual = parse_formatted_conversations(
        format_conversations(turns, turns_per_part=7)
    ).collect()
    assert len(actual) == 9
    for row in actual:
        conv_turns = [
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == row.conv_id
        ]
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        assert (row.n_turns, row.loss_chars) == (len(conv_turns), len(loss_text))
        assert row.turns_sha256 == hashlib.sha256(full_text.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_only_multipart_conversations_are_reshuffled(spark, many_tasks):
    positions = {
        1: [0, 1, 3],
        2: [0, 4, 9],
        3: [5, 6],
        4: [-1, 0],
        5: [0, None],
        None: [2],
    }
    record = json.dumps({"role": "assistant", "text": "Yo"})
    rows = [
        (conv_id, turn, record)
        for conv_id, indices in positions.items()
        for turn in indices
    ]
    turns = normalize_turns(
        spark.createDataFrame(rows, RECORDS_SCHEMA), order_column="turn"
    )
    formatted = format_conversations(turns, turns_per_part=4)
    parts = formatted.collect()
    assert {row.conv_id for row in parts if row.is_whole} == {1, None}
    assert len(parts) == 10 and all(row.formatted for row in parts)

    digests = parse_formatted_conversations(formatted)
    counts = [(row.conv_id, row.n_turns) for row in digests.collect()]
    assert Counter(counts) == Counter(
        (conv_id, len(indices)) for conv_id, indices in positions.items()
    )
    assert "ReusedExchange" in digests._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("conv_id, position", [(1, 0), (None, None)])
def test_records_with_same_id_and_position_are_split_across_rows(
    spark, conv_id, position
):
    texts = sorted(f"Yo {n % 7}" for n in range(22))
    rows = [
        (conv_id, position, json.dumps({"role": "assistant", "text": x}))
        for x in texts[::-1]
    ]
    turns = normalize_turns(
        spark.createDataFrame(rows, RECORDS_SCHEMA), order_column="turn"
    )
    formatted = format_conversations(turns, turns_per_part=4)
    pieces = formatted.orderBy("part", "piece").collect()
    assert [len(row.loss_spans) for row in pieces] == [4, 4, 4, 4, 4, 2]
    assert not any(row.is_whole for row in pieces)

    (row,) = parse_formatted_conversations(formatted).collect()
    assert (row.conv_id, row.n_turns) == (conv_id, 22)
    assert row.loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    turns = normalize_turns(spark.createDataFrame([], RECORDS_SCHEMA))
    assert parse_formatted_conversations(format_conversations(turns)).count() == 0
