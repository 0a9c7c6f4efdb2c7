"""Tests for periodic run detection against a brute-force search, using synthetic texts."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm.jobs import document_runs
from lendlake.llm.periodic_runs import (
    find_maximal_runs,
    find_periodic_runs,
    summarize_runs,
)
from tests.comparing import assert_same_rows
from tests.tables import get_physical_plan


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    word_ids = {word: i for i, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate([[0], symbols[period:] == symbols[:-period], [0]])
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_long_enough = ends - starts + period >= max(min_length, min_repeats * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda x: (x[0], x[2])
    )


def brute_force_report(words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join("%d,%d,%d\n" % run for run in runs)
    collapsed_text = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *[
            sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ],
    )


REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.tuples(inner, st.integers(1, 4), inner).map(
        lambda x: x[0] * x[1] + x[2]
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None)
@given(REPETITIVE_SEQUENCES, st.integers(1, 24), st.integers(3, 4))
def test_finds_each_maximal_run_exactly_once(symbols, min_length, min_repeats):
    runs = find_maximal_runs(np.array(symbols, np.int64), min_length, min_repeats)
    assert list(map(tuple, runs.T.tolist())) == brute_force_runs(
        symbols, min_length, min_repeats
    )


def test_runs_and_collapsed_texts_match_brute_force(documents, prose):
    rng, fibonacci = random.Random(1), ["a", "a b"]
    for _ in range(14):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [None, "", " \t\n", "one", "a " * 23, "a " * 23, "a\x0b" * 24, "a\xa0" * 40]
    texts += fibonacci[-1:]
    texts += [
        "a A " * 12,
        ("x " * 30 + "y ") * 4,
        "b " * 24 + "c " * 24,
        "é\0 𝄞\r\n" * 12,
    ]
    for _ in range(60):
        repeated = split_words(prose(rng.randint(1, 70))) * 9
        texts.append(
            f"{prose(9)} {' '.join(repeated[: rng.randint(0, len(repeated))])}\n{prose(3)}"
        )
    rows = [*enumerate(texts), (None, texts[6]), (6, texts[6])]
    result = find_periodic_runs(documents(rows))
    expected = [
        (doc_id, *brute_force_report(split_words(text))) for doc_id, text in rows
    ]
    assert_same_rows(summarize_runs(result).collect(), expected)
    assert result.filter("doc_id = 11").first()[1:] == (
        48,
        [(0, 24, 1), (24, 24, 1)],
        "b c",
    )


def test_processes_very_long_text_without_truncation(documents):
    pattern = " ".join(map(str, range(70_001)))
    (row,) = find_periodic_runs(
        documents([(1, f"before {f'{pattern} ' * 5}after")])
    ).collect()
    assert (
        row.runs == [(1, 350_005, 70_001)]
        and row.collapsed == f"before {pattern} after"
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(documents):
    assert summarize_runs(find_periodic_runs(documents([]))).collect() == []
    assert find_periodic_runs(documents([(1, None)])).collect() == [(1, 0, [], "")]
    with pytest.raises(ValueError, match="three periods"):
        find_periodic_runs(documents([]), min_repeats=2)


def test_job_covers_every_document_without_shuffle(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    report = document_runs(spark, small_dir)
    expected = [
        (row.doc_id, *brute_force_report(split_words(row.text)))
        for row in docs.collect()
    ]
    assert_same_rows(report.collect(), expected)
    assert "Exchange" not in get_physical_plan(report)
