"""Tests for column profiles against pandas, and sketch estimates against exact counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lendlake.duckdb_sql import build_statement
from lendlake.operators.sketches import approximate_quantiles, find_frequent_values
from lendlake.profiling import columns, jobs
from lendlake.sources.csv_files import scan_csv
from lendlake.sources.literals import create_literal_table
from tests.comparing import run_sql
from tests.made_up import write_csv

DATA_FIXTURES = ["medium_dir", "odd_dir", "empty_dir"]


def test_csv_profile_matches_pandas_describe(spark, tmp_path):
    data = {
        "whole": ["1", "2", "3", "4", "NA", ""],
        "large": [
            "1000000000.25",
            "1000000000.5",
            "1e9",
            "null",
            "1000000001",
            "1000000000.75",
        ],
        "spoiled": ["b", "a", "b", "12", "N/A", "7_"],
        "nothing": ["", "NaN", "None", "<NA>", "#N/A", ""],
    }
    path = write_csv(
        tmp_path / "t.csv", [dict(zip(data, row)) for row in zip(*data.values())]
    )
    pdf = pd.read_csv(path)
    profiles = {
        row.column_name: row
        for row in columns.profile_tables({"t": scan_csv(spark, path)}).collect()
    }

    assert [profiles[name].kind for name in data] == [
        "integer",
        "decimal",
        "text",
        "empty",
    ]
    assert {
        name: row.blank_cells for name, row in profiles.items()
    } == pdf.isna().sum().to_dict()
    for name in ("whole", "large"):
        row, expected = profiles[name], pdf[name].describe().tolist()[1:]
        assert [
            row.mean,
            row.std,
            row.min_value,
            row.p25,
            row.p50,
            row.p75,
            row.max_value,
        ] == pytest.approx(expected, rel=1e-9)
    text_profile = profiles["spoiled"]
    assert [
        text_profile.distinct_count,
        text_profile.top_value,
        text_profile.top_count,
    ] == pdf["spoiled"].describe().tolist()[1:]


def test_column_with_non_numeric_last_value_is_inferred_as_text(spark):
    df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id", "IF(id = 4999, '1_', string(id)) AS spoiled"
    )
    assert [
        row.column_name for row in columns.describe_numeric({"t": df}).collect()
    ] == ["id"]
    assert columns.describe_numeric({"t": df.selectExpr("'x' AS text")}).count() == 0


def test_date_coverage_skips_a_table_without_dates(spark):
    dated_df = create_literal_table(
        spark, [("2023-01-15",), ("n/a",)], "Snapshot_Date string"
    )
    assert [
        row.feed
        for row in columns.compute_date_coverage(
            {"a": dated_df, "b": spark.range(1)}
        ).collect()
    ] == ["a"]
    assert columns.compute_date_coverage({"b": spark.range(1)}).count() == 0


def test_samples_redact_pii(spark, capsys):
    # The name and SSN are synthetic.
    people_df = create_literal_table(
        spark,
        [("ゼル", "900-11-2222", "Clerk")] * 9,
        "Name string, SSN string, job string",
    )
    columns.show_samples({"people": people_df})
    output = capsys.readouterr().out
    assert output.count("Clerk") == 5
    assert "ゼル" not in output and "2222" not in output


def assert_quantiles_within_bounds(
    rows, values_by_column: dict[str, np.ndarray]
) -> None:
    assert Counter(row.column_name for row in rows) == dict.fromkeys(
        values_by_column, len(jobs.REPORTED_PERCENTS)
    )
    for row in rows:
        values = values_by_column[row.column_name]
        probability = row.percent / 100
        assert row.value_count == len(values) and row.value in values
        assert (values < row.value).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.value).sum() >= (probability - 0.001) * len(values) - 1


def test_merged_quantile_sketches_stay_within_error_bound(spark):
    df = spark.range(0, 900_000, numPartitions=300).selectExpr(
        "id", "IF(id % 3 = 0, 5, id) AS hot"
    )
    ids = np.arange(900_000)
    rows = approximate_quantiles(df, df.columns, jobs.REPORTED_PERCENTS).collect()
    assert_quantiles_within_bounds(
        rows, {"id": ids, "hot": np.where(ids % 3 == 0, 5, ids)}
    )


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_reports_frequent_values_and_excludes_rare_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = run_sql(
        data_dir,
        "SELECT feed, column_name, value, count(*),"
        " sum(count(*)) OVER (PARTITION BY feed, column_name)"
        f" FROM ({build_statement('raw_cells')}) WHERE value <> '' GROUP BY 1, 2, 3",
    ).fetchall()
    estimates = {
        row[:3]: row for row in jobs.approx_frequent_values(spark, data_dir).collect()
    }
    for *key, count, total in exact_counts:
        row = estimates.pop(tuple(key), None)
        assert row or count < 0.02 * total
        if row:
            assert count >= 0.01 * total
            assert (
                row.value_count == total
                and abs(row.estimated_count - count) <= 0.005 * total
            )
    assert not estimates


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 100 = 1 THEN 'common'"
        " WHEN id % 222 = 3 THEN 'rare' ELSE string(id) END"
    )
    df = spark.range(0, 2_000_000, numPartitions=40).selectExpr(f"{value_expr} AS text")
    (row,) = find_frequent_values(df, 0.015).collect()
    assert (row.value, row.value_count) == ("common", 1_000_000)
    assert abs(row.estimated_count - 20_000) <= 5000
