"""Test upload parsing against a character-by-character reference parser, using synthetic data."""

from __future__ import annotations

from itertools import product

from lendlake.uploads.jobs import csv_file_scan
from lendlake.uploads.parsing import split_fields
from tests.comparing import assert_same_rows
from tests.made_up import write_tables
from tests.tables import evaluate


def parse_line_reference(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif char == '"' and state == "closed":
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, (
                "plain" if state == "start" else state
            )
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_short_lines(spark):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a,"', repeat=size)
    ]
    lines += ['"$1\\",\\', '"\r",\r', '" a ", b ']
    assert dict(zip(lines, evaluate(spark, split_fields, lines))) == {
        line: parse_line_reference(line) for line in lines
    }


def test_split_fields_handles_long_lines_without_stack_overflow(spark):
    lines = ['"a",' * 50_000, '"' + 'a""' * 50_000 + '"', '"' + 'a""' * 50_000]
    assert evaluate(spark, split_fields, lines) == [
        ["a"] * 50_000 + [""],
        ['a"' * 50_000],
        None,
    ]


def test_csv_file_scan_uses_per_file_headers_and_quarantines_malformed_lines(
    spark, tmp_path
):
    contents = [
        '\ufeff\r\nAGE,x,Customer_ID,age\r\n1,,"a,""b""",2\r\n\r\n""\r\n3,"\r\n',
        '"age\n4',
        None,
    ]
    uploads = [
        {"file_id": n, "feed": "attributes", "content": text}
        for n, text in enumerate(contents)
    ]
    parsed = csv_file_scan(
        spark, write_tables(tmp_path / "in", {"feed_files": uploads}), str(tmp_path)
    )
    assert_same_rows(
        parsed.select("file_id", "line_no", "customer_id", "age").collect(),
        [(0, 3, 'a,"b"', "1"), (0, 5, None, None)],
    )
    malformed = spark.read.parquet(f"{tmp_path}/broken_lines/uploads")[
        ["file_id", "line_no", "line"]
    ]
    assert_same_rows(malformed.collect(), [(0, 6, '3,"'), (1, 1, '"age')])
