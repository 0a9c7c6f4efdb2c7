"""Tests for multiline CSV records, unbalanced quotes and schema inference across input splits.

All data is synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lendlake.sources import csv_records
from lendlake.sources.csv_files import MalformedLinesError, CsvFiles, scan_csv
from tests.comparing import assert_same_rows

HEADER = "id,name,age,note,day"


@pytest.fixture(autouse=True)
def small_blocks(settings):
    with settings({"spark.sql.files.maxPartitionBytes": "4000"}):
        yield


def written(row) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value and set(value) & set(',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(map(format_field, row))


def write_lines(path, lines, line_end: str = "\n") -> str:
    path.write_bytes(line_end.join([*lines, ""]).encode())
    return str(path)


def assert_read_as(spark, path, expected_rows, expected_malformed) -> CsvFiles:
    files = CsvFiles(spark, str(path))
    assert_same_rows(
        files.rows().collect(),
        [[value or None for value in row] for row in expected_rows],
    )
    assert sorted(row.line for row in files.broken_lines().collect()) == sorted(
        expected_malformed
    )
    return files


def test_paired_unbalanced_quotes_reject_only_their_two_lines(spark, tmp_path):
    malformed_pairs = [
        {5: '"5,a,30,b,c', 895: '",a,30,b,c'},
        {5: '5,"Bob,30,b,c', 800: '800,Tall 6ft 2",30,b,c'},
        {5: '5,"Bob,30,b,c', 6: '6,Tall 6ft 2",30,b,c'},
        {5: '5,"Bob,30,b,c', 800: '800,a,30,Tall 6ft 2",c'},
        {5: '5,a,30,b,"', 6: '6,a,30,b,c"'},
        {5: '"5,short', 700: '",a,30,b,c'},
    ]
    rows = []
    for file_index, malformed in enumerate(malformed_pairs):
        file_rows = {n: (str(n), "a", "30", "b", "c") for n in range(1000)}
        lines = [malformed.get(n) or written(row) for n, row in file_rows.items()]
        write_lines(tmp_path / f"{file_index}.csv", [HEADER, *lines])
        rows += [row for n, row in file_rows.items() if n not in malformed]
    assert len(rows) == 998 * len(malformed_pairs)
    assert_read_as(
        spark,
        tmp_path,
        rows,
        [line for pair in malformed_pairs for line in pair.values()],
    )


@pytest.mark.parametrize(
    "letters", ["ab 1", 'ab ,"'], ids=["no quoted cells", "quoted cells"]
)
def test_unbalanced_quote_at_any_position_does_not_affect_other_lines(
    spark, tmp_path, letters
):
    rng = random.Random(letters)
    rows = []
    malformed = []
    for file_index, corruption_rate in enumerate([0.01, 0.1, 0.5, 1.0] * 2):
        lines = []
        for _ in range(600):
            row = ["".join(rng.choices(letters, k=rng.randint(0, 3))) for _ in range(5)]
            lines.append(written(row))
            if rng.random() < corruption_rate:
                position = rng.choice(
                    [0, len(lines[-1]), rng.randint(0, len(lines[-1]))]
                )
                lines[-1] = f'{lines[-1][:position]}"{lines[-1][position:]}'
                malformed.append(lines[-1])
            else:
                rows.append(row)
        write_lines(
            tmp_path / f"{file_index}.csv",
            [HEADER, *lines],
            "\r\n" if file_index > 3 else "\n",
        )
    assert_read_as(spark, tmp_path, rows, malformed)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_multiline_values_in_file_with_unbalanced_quotes(
    spark, tmp_path, many_tasks, line_end
):
    rng = random.Random(2)
    lines = []
    rows = []
    malformed = []
    words = ["", "", "Ann", "Doe,", '"Jo"', '"', "\\", "é\r", ",x"]
    for row_index in range(3000):
        name = "\n".join(
            rng.choices(words, k=3000 if row_index == 70 else rng.randint(2, 4))
        )
        row = [
            rng.choice(["", str(row_index)]),
            name,
            "30",
            rng.choice(["", "a,b"]),
            "",
        ]
        if row_index != 70 and rng.random() < 0.6:
            row[1] = name.replace("\n", " ").replace("\r", " ")
        if "\n" not in row[1] and rng.random() < 0.5:
            malformed.append(rng.choice(['"{}', '{}"']).format(written(row)))
            lines.append(malformed[-1])
        else:
            rows.append(row)
            lines.append(written(row))
    path = write_lines(tmp_path / "one.csv", ["﻿", HEADER, *lines], line_end)
    df = assert_read_as(spark, path, rows, malformed).rows()
    multiline_df = df.withColumn("task", F.spark_partition_id()).filter(
        F.col("name").contains("\n")
    )
    assert multiline_df.select("task").distinct().count() > 4


def test_quoted_value_can_contain_lines_that_look_like_records(spark, tmp_path):
    plain_row = ("1", "a", "30", "b", "c")
    multiline_row = (
        "2",
        f"pasted:\n{HEADER}\n" + f"{written(plain_row)}\n" * 900 + "end",
        "31",
        "",
        "d",
    )
    rows = [plain_row, multiline_row, plain_row]
    write_lines(tmp_path / "quoting.csv", [HEADER, *map(written, rows), '"3,a,30,b,c'])
    write_lines(tmp_path / "other.csv", [HEADER.upper(), '4,"x\ny",5,,'])
    assert_read_as(
        spark, tmp_path, [*rows, ("4", "x\ny", "5", "", "")], ['"3,a,30,b,c']
    )


def test_record_exceeding_max_lines_is_malformed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 50)
    path = write_lines(tmp_path / "a.csv", [HEADER, '1,"a', *["2,b"] * 60, 'c",3,4,5'])
    assert_read_as(spark, path, [("2", "b", "", "", "")] * 60, ['1,"a', 'c",3,4,5'])


def test_handles_ragged_rows_irregular_headers_and_empty_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["a,A,", "1", "", "1,2,3,4", "a,A,"])
    write_lines(tmp_path / "b.csv", ['"a","a",""'])
    write_lines(tmp_path / "c.csv", [])
    rows = [("1", "", ""), ("1", "2", "3"), ("a", "A", "")]
    assert assert_read_as(spark, tmp_path, rows, []).names == ["a0", "A1", "_c2"]
    assert scan_csv(spark, str(tmp_path / "c.csv"), infer=True).collect() == []
    assert_read_as(
        spark, write_lines(tmp_path / "d.csv", ["a,b", "1,2"], "\r"), [("1", "2")], []
    )
    with pytest.raises(MalformedLinesError, match="header"):
        CsvFiles(spark, write_lines(tmp_path / "e.csv", ['"a,b', "1,2"]))


def test_schema_inference_ignores_malformed_lines(spark, tmp_path):
    lines = [
        "n,big,x,day,at,flag,text,none,a.b",
        '+7,2147483648,1e3,2024-02-29,2024-01-01,TRUE,"two\nlines",,NA',
        '"junk,junk,junk,junk,junk,junk,junk,junk,junk',
        ",1,2,,2024-03-31T02:30:00,false,2023-02-29,,1",
    ]
    path = write_lines(tmp_path / "a.csv", lines)
    malformed = []
    typed_df = scan_csv(
        spark, path, infer=True, set_aside=lambda df: malformed.extend(df.collect())
    )
    assert [row.line for row in malformed] == [lines[2]]
    assert [dtype for _, dtype in typed_df.dtypes] == (
        "int bigint double date timestamp_ntz boolean string string string".split()
    )
    expected = [
        (
            7,
            2**31,
            1e3,
            date(2024, 2, 29),
            datetime(2024, 1, 1),
            True,
            "two\nlines",
            None,
            "NA",
        ),
        (
            None,
            1,
            2.0,
            None,
            datetime(2024, 3, 31, 2, 30),
            False,
            "2023-02-29",
            None,
            "1",
        ),
    ]
    assert_same_rows(typed_df.collect(), expected)
