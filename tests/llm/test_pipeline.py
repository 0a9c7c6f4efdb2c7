"""Integration tests for the four corpus pipeline stages, using synthetic documents."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_applies_and_preserves_clean_documents(spark, prose, byte_tokenizer):
    clean = {n: "\n".join(prose(12) for _ in range(1 + n % 7)) for n in range(30)}
    passage = "\n".join(prose(10) for _ in range(30))
    line = prose(300)
    texts = clean | {
        40: None,
        41: "",
        42: "12 34 %%%",
        43: "Это совсем другой язык и другие буквы",
    }
    texts |= {
        50: f"{passage}\n{prose(400)}",
        51: f"{prose(400)}\n{passage}",
        52: clean[6],
    }
    texts |= {60: line, 61: f"{line} {prose(3)}", 62: prose(30_000), None: prose(20)}
    rows = [
        (n, text, "en" if n in clean else None, None, 0) for n, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS content_hash"
    )

    expected_ids = Counter([*texts, 0])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[40, 41, 42, 43], [52], [61]]
    ):
        output_rows = stage(spark, docs, "").collect()
        expected_ids -= Counter(dropped_ids)
        assert Counter(row.doc_id for row in output_rows) == expected_ids
        assert list(output_rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        docs = spark.createDataFrame(output_rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", "1 AS removed_lines"
        )

    shortened = [row for row in output_rows if row.text != texts[row.doc_id]]
    assert [(row.doc_id, row.n_chars) for row in shortened] == [
        (51, len(shortened[0].text))
    ]
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "").filter("start = 0").collect()
    )
    assert Counter(row.doc_id for row in pieces) == expected_ids


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)]], ids=["empty", "nulls"]
)
def test_empty_or_null_input_produces_no_sequences(
    spark, tmp_path, byte_tokenizer, rows
):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_removes_near_duplicate_despite_line_deduplication(
    spark, prose, tmp_path, byte_tokenizer
):
    lines = [prose(60) for _ in range(9)]
    near_duplicate = [
        f"{line} {prose(1)}" if n % 3 == 0 else line for n, line in enumerate(lines)
    ]
    partial_overlap = [*lines[:2], prose(400)]
    rows = [
        (n, "\n".join(x), "en", "web", 0)
        for n, x in enumerate([lines, near_duplicate, partial_overlap])
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0, 2}


def test_downstream_stages_keep_null_and_empty_texts(spark, byte_tokenizer):
    docs = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "en", "web", 0)], DOCUMENTS_SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert sorted(row.doc_id for row in stage(spark, docs, "").collect()) == [1, 2]
