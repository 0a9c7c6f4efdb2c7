"""Tests for parallel, exactly-once CSV streaming, using valid and malformed synthetic files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendlake.folders import Folder
from lendlake.months import END_SETTING
from lendlake.plans.datamart import Datamart
from lendlake.plans.erasure import erase_customers
from lendlake.plans.freshness import Lineage
from lendlake.sources.deliveries import read_file_batch
from lendlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, Feed
from lendlake.sources.literals import create_literal_table
from lendlake.sources.tables import InputTables
from lendlake.streaming import layers
from lendlake.streaming.intake import CsvIngestion
from lendlake.streaming.jobs import stream_feeds_to_gold, stream_silver_financials
from tests.comparing import assert_same_rows
from tests.made_up import write_csv
from tests.marts import FEB, JAN, assert_consistent_with_bronze, row, stop, upload
from tests.tables import get_data_file_mtimes


def deliver(
    input_dir: Path, feed: Feed, filename: str, customers, *extra_lines: str
) -> None:
    feed_dir = input_dir / f"raw_{feed.name}.csv"
    feed_dir.mkdir(parents=True, exist_ok=True)
    rows = [row(feed, customer) for customer in customers]
    (feed_dir / filename).write_text(upload(0, feed, rows, *extra_lines)["content"])


def test_ingests_multiline_csv_with_unbalanced_quotes_in_parallel(
    spark, tmp_path, settings
):
    names = {n: f"Made\nUp, {n}" if n % 7 == 0 else f"Made Up {n}" for n in range(2000)}
    lines = [f'{n},"{name}",30,,Clerk,{JAN}' for n, name in names.items()]
    lines[100], lines[900] = (
        f'100,"Bob,30,,Clerk,{JAN}',
        f'900,Tall 6ft 2",30,,Clerk,{JAN}',
    )
    deliver(tmp_path, ATTRIBUTES, "all.csv", [], *lines)
    ingestion = CsvIngestion(spark, f"{tmp_path}/intake", ATTRIBUTES)
    with settings({"spark.sql.files.maxPartitionBytes": "8192"}):
        ingestion.catch_up(InputTables(spark, tmp_path).files(ATTRIBUTES))

    expected = [(str(n), name) for n, name in names.items() if n not in (100, 900)]
    assert_same_rows(
        ingestion.records.read().select("customer_id", "full_name").collect(), expected
    )
    assert sorted(x.line for x in ingestion.broken.read().collect()) == [
        lines[100],
        lines[900],
    ]
    assert len(get_data_file_mtimes(ingestion.records.root)) >= 8


def test_batch_handles_mixed_headers_line_endings_and_malformed_files(spark, tmp_path):
    files = {
        "plain [1] {a,b} 5%.csv": f"customer_id,age,snapshot_date\n1,31,{JAN}\n",
        "returns.csv": f"customer_id,age,snapshot_date\r2,32,{JAN}\r",
        "moved.csv": f"Snapshot_Date,branch,Customer_ID\r\n{JAN},north,3\r\n",
        "only header.csv": "customer_id,age,snapshot_date",
        "empty.csv": "",
        "headless.csv": f"4,34,{JAN}\n",
        "stray.csv": f'customer_id,"age,snapshot_date\n5,35,{JAN}\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    batch = read_file_batch(spark, ATTRIBUTES, [f"{tmp_path}/{name}" for name in files])
    actual = batch.rows.select("customer_id", "age", "branch").collect()
    assert_same_rows(
        actual, [("1", "31", None), ("2", "32", None), ("3", None, "north")]
    )
    rejected_lines = (files["headless.csv"] + files["stray.csv"]).splitlines()
    assert sorted(x.line for x in batch.broken_lines.collect()) == sorted(
        rejected_lines
    )


@pytest.mark.parametrize("step", ["move", "write_note"])
def test_ingestion_is_exactly_once_after_failure(spark, tmp_path, monkeypatch, step):
    def ingest_and_count() -> int:
        return (
            stream_silver_financials(spark, str(tmp_path), f"{tmp_path}/out")
            .first()
            .silver_rows
        )

    deliver(tmp_path, FINANCIALS, "first [1] 5%.csv", [1, 2])
    assert ingest_and_count() == 2
    deliver(tmp_path, FINANCIALS, "second.csv", [3, 4, 5])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Folder, step, stop)
        ingest_and_count()
    assert ingest_and_count() == 5


def test_erasure_rewrites_ingested_files_without_reprocessing(spark, tmp_path):
    mart = Datamart(spark, f"{tmp_path}/out")
    for name, customers in {
        "mixed.csv": [1, 99],
        "alone.csv": [99],
        "other.csv": [2],
    }.items():
        deliver(tmp_path, FINANCIALS, name, customers, '"99,broken')
    stream_silver_financials(spark, str(tmp_path), mart.root)
    folder = mart.path_of("streams/silver_financials/intake/financials")
    ingestion = CsvIngestion(spark, folder, FINANCIALS)
    before = get_data_file_mtimes(ingestion.records.root)
    ingestion.records.read().write.parquet(f"{ingestion.records.root}/draft")

    erase_customers(mart, create_literal_table(spark, [("99",)], "customer_id string"))
    assert get_data_file_mtimes(ingestion.records.root).keys() == before.keys()
    assert sorted(x.customer_id for x in ingestion.records.read().collect()) == [
        "1",
        "2",
    ]
    assert [x.line for x in ingestion.broken.read().collect()] == [None] * 3

    deliver(tmp_path, FINANCIALS, "later.csv", [3, 99])
    assert (
        stream_silver_financials(spark, str(tmp_path), mart.root).first().silver_rows
        == 3
    )


def test_stream_to_gold_handles_out_of_order_feeds_and_restart(
    spark, tmp_path, settings, monkeypatch
):
    mart = Datamart(spark, f"{tmp_path}/out")
    deliver(tmp_path, CLICKSTREAM, "a.csv", [1, 2, 3])
    deliver(tmp_path, LOANS, "a.csv", [1, 2], '"LN9,broken')
    with settings({END_SETTING: str(FEB)}):
        stream_feeds_to_gold(spark, str(tmp_path), mart.root)
        bronze_mtimes = get_data_file_mtimes(f"{mart.root}/bronze")
        deliver(tmp_path, FINANCIALS, "b.csv", [2, 4])
        write_csv(
            tmp_path / "raw_clickstream.csv/b.csv",
            [row(CLICKSTREAM, 4, device="phone")],
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(layers, "refresh_gold", stop)
            stream_feeds_to_gold(spark, str(tmp_path), mart.root)
        counts_df = stream_feeds_to_gold(spark, str(tmp_path), mart.root).orderBy(
            "snapshot_date"
        )

    assert counts_df.select(
        "gold_rows", "gold_with_financials", "label_rows"
    ).first() == (4, 2, 2)
    assert bronze_mtimes.items() <= get_data_file_mtimes(f"{mart.root}/bronze").items()
    assert [x.line for x in mart.broken_lines(LOANS).collect()] == ['"LN9,broken']
    assert not Lineage(mart).everything_stale()
    assert_consistent_with_bronze(mart)
