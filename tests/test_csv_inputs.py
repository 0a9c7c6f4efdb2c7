"""Tests that input feeds give the same results whether they are stored as CSV or Parquet."""

from __future__ import annotations

import pytest
from lendlake.sources.csv_files import export_csv
from lendlake.sources.feeds import ALL_FEEDS, ATTRIBUTES, LOANS
from lendlake.sources.tables import InputTables
from lendlake.streaming.jobs import stream_loan_status
from tests.made_up import write_csv
from tests.marts import row


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("csv")
    tables = InputTables(spark, odd_dir)
    for feed in ALL_FEEDS:
        export_csv(tables.raw(feed), f"{folder}/raw_{feed.name}.csv")
    return str(folder)


def test_columns_are_resolved_by_name_and_missing_columns_are_null(spark, tmp_path):
    row = {
        "Snapshot_Date": "2023-01-01",
        "branch": "north",
        "AGE": "30",
        "Customer_ID": "7",
    }
    write_csv(tmp_path / "raw_attributes.csv", [row])
    raw_df = InputTables(spark, tmp_path).raw(ATTRIBUTES)
    assert raw_df.dtypes == [(name, "string") for name in ATTRIBUTES.columns]
    assert raw_df.collect() == [("7", None, "30", None, None, "2023-01-01")]


@pytest.mark.parametrize(
    "closing", [[], ['LN2",7,,0,0,0,0,0,']], ids=["alone", "paired"]
)
def test_stream_quarantines_only_lines_with_unbalanced_quotes(spark, tmp_path, closing):
    lines = [
        f"{loan_id},7,2023-01-01,0,0,0,0,0,2023-01-01"
        for loan_id in ('"LN1', "LN3", "LN4")
    ]
    (tmp_path / "raw_loans.csv").write_text(
        "\n".join([",".join(LOANS.columns), *lines, *closing])
    )
    loans = stream_loan_status(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(loan.loan_id for loan in loans) == ["LN3", "LN4"]
    malformed_df = spark.read.parquet(
        f"{tmp_path}/out/streams/loan_status/intake/loans/broken_lines"
    )
    assert sorted(record.line for record in malformed_df.collect()) == [
        lines[0],
        *closing,
    ]


def test_stream_handles_reordered_columns(spark, tmp_path):
    loan = row(LOANS, 7)
    write_csv(tmp_path / "raw_loans.csv", [dict(reversed(loan.items()))])
    [status] = stream_loan_status(spark, str(tmp_path)).collect()
    assert status.loan_id == loan["loan_id"]
