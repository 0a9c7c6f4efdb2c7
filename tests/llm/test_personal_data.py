"""Tests for PII detection against reference regexes and held-out labels. All data is synthetic."""

from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm.jobs import personal_data_spans
from lendlake.llm.personal_data import (
    SpanModel,
    find_personal_data,
    fit_label_model,
    fit_span_model,
    redact,
    summarize_spans,
    label_candidates,
)
from lendlake.llm.span_labelers import (
    BASE_KINDS,
    FAMILY_NAMES,
    GIVEN_NAMES,
    KINDS,
    find_base_spans,
    find_candidate_spans,
)
from tests.comparing import assert_same_rows


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits: list[int]) -> bool:
    weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in weighted) % 10 == 0


REFERENCE_RULES = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 14 <= len(extract_digits(x)) <= 19
        and is_luhn_valid(extract_digits(x)),
    ),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 10 <= len(extract_digits(x)) <= 15),
)


def find_reference_spans(text: str) -> list[tuple]:
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def build_reference_report(text: str | None) -> tuple:
    spans = find_reference_spans(text or "")
    serialized_spans = ",".join(
        f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    counts = [sum(span[1] == kind for span in spans) for kind in range(len(BASE_KINDS))]
    return *counts, sha256(serialized_spans.encode()).hexdigest()


FRAGMENTS = [
    *"a@.+-_ ()07é٣\n",
    "256",
    "0001.",
    "1.2.",
    "b.c",
    "4111 1111 ",
    "1111",
    "+1 555 ",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == find_reference_spans(text)
    extra_spans = sorted(set(find_candidate_spans(text)) - set(find_base_spans(text)))
    for span in extra_spans:
        overlapping = [
            x
            for x in find_candidate_spans(text)
            if x.start < span.end and span.start < x.end
        ]
        assert overlapping == [span]


@pytest.mark.parametrize(
    "piece", ["a", "1", "0.", "1 ", "a@", "+1", "Ab ", "a.", "-", "x(at)y "]
)
def test_scans_very_long_text_in_linear_time(piece):
    start_time = time.process_time()
    assert find_candidate_spans(f"{piece * 100_000}\n1 who@example.com")[
        -1
    ].kind == KINDS.index("email")
    assert time.process_time() - start_time < 5


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.6, 0.6, 0.7, 0.85, 0.62])
    y_true = np.where(rng.random(50_000) < 0.25, 1, -1)
    votes = y_true[:, None] * np.where(rng.random((len(y_true), 6)) < accuracy, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    name_kind = KINDS.index("name")
    model = fit_label_model(np.full(len(patterns), name_kind), patterns, counts)
    assert model.accuracy == pytest.approx(accuracy, abs=0.015)
    assert model.share[name_kind] == pytest.approx(0.25, abs=0.015)
    y_pred = model.probability(np.full(len(votes), name_kind), votes) > 0.5
    assert (
        np.mean(y_pred == (y_true > 0))
        > np.mean((votes.sum(axis=1) > 0) == (y_true > 0)) + 0.04
    )


def generate_pii_mentions(
    prose, count: int, seed: int
) -> list[tuple[str, tuple | None]]:
    """Generate texts with one candidate each, paired with its offsets if it is PII, else None."""
    rng = random.Random(seed)

    def generate_number(template: str, digits: str = "123456789") -> str:
        return re.sub("#", lambda _: rng.choice(digits), template)

    def generate_name() -> str:
        use_known_name = rng.random() < 0.8
        names = [rng.choice(sorted(x)) for x in (GIVEN_NAMES, FAMILY_NAMES)]
        return (" ".join(names) if use_known_name else prose(2)).title()

    pii_templates = [
        (["dear ", "signed by ", "signed by ", "name: "], generate_name),
        (["call ", "phone: ", "on "], lambda: generate_number("(###) 555-01##")),
        (["ssn ", "social security "], lambda: generate_number("2##-##-####")),
        (['token = "', "key "], lambda: generate_number("#" * 40, "0123456789abcdef")),
        (["born on "], lambda: generate_number("1#.0#.19##")),
        (["write to "], lambda: f"{prose(1)} [at] example [dot] org"),
        (["lives at "], lambda: f"{generate_number('##')} {prose(1).title()} Street"),
    ]
    non_pii_templates = [
        (["under ", "see "], lambda: f"{prose(1).title()} Software Foundation"),
        (["visit ", "near "], lambda: prose(2).title()),
        (["order #", "invoice "], lambda: generate_number("#" * 10)),
        (["isbn "], lambda: generate_number("978-#-##-######-#")),
        (["published ", "as of "], lambda: generate_number("20##-0#-1#")),
    ]
    mentions = []
    for _ in range(count):
        is_pii = rng.random() < 0.5
        cues, value = rng.choice(pii_templates if is_pii else non_pii_templates)
        prefix = f"{prose(5)} {rng.choice(cues)}"
        value = value()
        offsets = (len(prefix), len(prefix + value)) if is_pii else None
        mentions.append((f"{prefix}{value} {prose(4)}.", offsets))
    return mentions


def test_classifier_is_accurate_on_held_out_texts_and_outperforms_labelers(
    documents, prose
):
    train_texts = [text for text, _ in generate_pii_mentions(prose, 6000, 1)]
    model = fit_span_model(label_candidates(documents(enumerate(train_texts))))
    assert all(
        0.55 <= reliability <= 0.99 for reliability in model.reliabilities.values()
    )

    texts, offsets = zip(*generate_pii_mentions(prose, 2000, 2))
    held_out = documents(enumerate(texts))
    expected = {(doc_id, *span) for doc_id, span in enumerate(offsets) if span}
    predictions = find_personal_data(held_out, model).collect()
    predictions = {
        (row.doc_id, span.start, span.end) for row in predictions for span in row.spans
    }
    assert len(predictions & expected) >= 0.98 * max(len(predictions), len(expected))

    label_model_predictions = {
        (row.doc_id, span.start, span.end)
        for row in label_candidates(held_out).collect()
        for span in row.candidates
        if model.labels.probability(np.array(span.kind), np.array(span.votes)) > 0.5
    }
    assert len(predictions ^ expected) < len(label_model_predictions ^ expected)
    redacted_ids = {
        n for n, text in redact(held_out, model).collect() if text != texts[n]
    }
    assert redacted_ids == {doc_id for doc_id, *_ in predictions}


def test_preserves_base_spans_for_edge_case_rows(documents):
    overlapping = "𝄞 mail a@10.0.0.1 or +41 1111 1111 1114, pay 4111-1111-1111-1111."
    rows = [
        (1, None),
        (2, ""),
        (3, overlapping),
        (3, overlapping),
        (None, "1.2.3.256 1.2.3.4.5"),
    ]
    report = summarize_spans(find_personal_data(documents(rows)))
    expected = [(doc_id, *build_reference_report(text)) for doc_id, text in rows]
    assert_same_rows(report.drop("spans").collect(), expected)
    assert (
        report.filter("doc_id = 3")
        .first()
        .spans.startswith("email:7:17,ip:9:17,phone:21:39")
    )

    empty_model = fit_span_model(label_candidates(documents([])))
    assert find_personal_data(documents([]), empty_model).collect() == []
    assert redact(documents(rows[:3]), empty_model).orderBy("doc_id").collect() == [
        (1, ""),
        (2, ""),
        (3, "𝄞 mail [EMAIL] or [PHONE], pay [CARD]."),
    ]


def test_job_reports_all_base_spans_and_ignores_plain_prose(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    for row in personal_data_spans(spark, medium_dir).collect():
        text = texts.pop(row.doc_id)
        assert row[1:-1] == build_reference_report(text)
        assert all(
            f"{KINDS[kind]}:{start}:{end}" in row.spans.split(",")
            for start, kind, end in find_reference_spans(text)
        )
        assert not row.spans or re.search("[0-9@]", text)
    assert not texts


def test_saved_model_round_trips_and_rejects_mismatched_labelers(spark, tmp_path):
    # The name and phone number are fictitious.
    text = "Dear Maria Weber, please call 555-010-4477."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    fitted = fit_span_model(label_candidates(docs))
    fitted.save(spark, str(tmp_path))
    loaded = SpanModel.load(spark, str(tmp_path))
    before, after = (
        find_personal_data(docs, model).first() for model in (fitted, loaded)
    )
    assert len(before.spans) == 2 and after == before

    model_json = (tmp_path / "span_model.json").read_text()
    assert "maria" not in model_json.lower()
    (tmp_path / "other").mkdir()
    (tmp_path / "other/span_model.json").write_text(
        model_json.replace("context_cue", "another")
    )
    with pytest.raises(ValueError, match="no span model"):
        SpanModel.load(spark, f"{tmp_path}/other")
