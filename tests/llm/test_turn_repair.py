"""Tests for conversation repair against a brute-force edit search, using synthetic chat turns."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from lendlake.llm.jobs import conversation_repairs
from lendlake.llm.turn_repair import (
    DONE,
    EditCosts,
    SuffixAutomaton,
    repair_conversations,
    with_digests,
)
from tests.comparing import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "row place part digest fault symbol initial cost audit `a.b` _route".split()
)


def brute_force_report(rows: list[tuple]) -> tuple:
    """Build the report for (turn, role, text) rows, trying edit scripts in (cost, audit) order."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    turns = [
        row[1:]
        for row in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
    ]
    faults = []
    for i, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in turns[:i]}
        checks["truncated"] = last_char not in ".!?"
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )

    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, result = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in result)
        if (i, role_codes) in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            break
        visited.add((i, role_codes))
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if i < len(turns):
            edits.append((2, "D", 1, []))
            if faults[i] in (None, "truncated"):
                penalty = 5 if faults[i] else 0
                edits.append((penalty, "K", 1, [turns[i]]))
                edits += [
                    (1 + penalty, "R", 1, [(x, turns[i][1])])
                    for x in ("user", "assistant")
                ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                heap, (cost + edit_cost, audit + op, i + consumed, (*result, *added))
            )

    turn_numbers = {row[0] for row in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        sha256("\n".join(map(":".join, result)).encode()).hexdigest(),
    )


def expected_reports(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(tuple(turn))
    return [
        (conv_id, *brute_force_report(turns))
        for conv_id, turns in conversations.items()
    ]


def table(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return df.selectExpr("*", *[f"'x' AS {name}" for name in CONFLICTING_COLUMNS])


def make_edge_case_conversations() -> list[tuple]:
    rng, rows = random.Random(5), []
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    for conv_id in [None, *range(150)]:
        for turn in range(60 if conv_id == 0 else rng.randint(1, 9)):
            texts = [f"Line {turn}."] * 5 + [
                "No!",
                "Eh?\n",
                f"cut {turn}",
                "\xa0",
                " \t",
                "",
                None,
            ]
            turn_number = rng.choice([turn] * 6 + [turn + 3, -1, None])
            row = (conv_id, turn_number, rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1] * 9 + [3])
    return [
        *rows,
        (-1, 0, "user", "long " * 400_000 + "?"),
        (-2, None, "system", "Alone."),
    ]


@pytest.mark.parametrize("part_turns", [2, 4096])
def test_min_cost_edits_match_brute_force_for_any_chunk_size(
    spark, many_tasks, part_turns
):
    rows = make_edge_case_conversations()
    repair = repair_conversations(table(spark, rows), part_turns=part_turns)
    assert_same_rows(with_digests(repair).collect(), expected_reports(rows))


def test_returns_repaired_turns_in_order(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello."),
    ]
    rows = [
        (1, turn, *message)
        for turn, message in enumerate([*messages, ("user", "More?")])
    ]
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    repair = repair_conversations(
        table(spark, rows), ids, EditCosts(insert=2, delete=3)
    )
    assert repair.turns.orderBy("position").drop("conv_id", "position").collect() == [
        (0, "K", "system", "Be brief."),
        (1, "K", "user", "Hi?"),
        (None, "I", "assistant", ""),
        (3, "K", "user", "Hello."),
        (4, "R", "assistant", "More?"),
    ]
    reports = with_digests(repair).orderBy("conv_id").collect()
    assert reports[0][:-1] == (1, 0, 0, 1, 0, 3, 6, min("KKDIKR", "KKDRKI"))
    assert reports[1:] == [(2, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())]


def test_empty_input_returns_no_rows(spark):
    assert with_digests(repair_conversations(table(spark, []))).collect() == []


def test_each_distinct_suffix_is_solved_once():
    signatures = sorted(map("".join, product("uaxU", repeat=5)))
    automaton = SuffixAutomaton(DONE, EditCosts())
    for signature in signatures:
        assert automaton.solve(signature) == SuffixAutomaton(DONE, EditCosts()).solve(
            signature
        )
    assert automaton.nodes == len(
        {x[:length] for x in signatures for length in range(6)}
    )


def test_job_covers_every_conversation(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    expected = expected_reports(
        turns.select("conv_id", "turn", "role", "text").collect()
    )
    assert_same_rows(conversation_repairs(spark, small_dir).collect(), expected)
