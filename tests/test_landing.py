"""Tests for ingestion read volume, line counts and malformed lines, using synthetic rows."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.cli import main
from lendlake.operators.tallies import RowCounter
from lendlake.plans.backfill import land
from lendlake.plans.datamart import Datamart
from lendlake.plans.landing import IngestionStats
from lendlake.sources.csv_files import MalformedLinesError
from lendlake.sources.feeds import ATTRIBUTES
from lendlake.sources.literals import create_literal_table
from tests.comparing import assert_same_rows
from tests.marts import FEB, JAN
from tests.tables import get_bytes_read, get_file_mtimes

HEADER = "customer_id,full_name,age,snapshot_date\n"


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, tmp_path / "mart")


def test_well_formed_file_is_ingested_validated_and_counted_in_one_scan(
    spark, mart, tmp_path
):
    path = tmp_path / "feed.csv"
    path.write_text(
        HEADER + f'1,"Up, Made",30,{JAN}\n2,Other,30,2023-01-15\n\n' * 100_000
    )
    bytes_before = get_bytes_read(spark)
    assert land(mart, ATTRIBUTES, path, JAN, FEB) == IngestionStats(
        200_000, 100_000, 100_000, 0
    )
    assert get_bytes_read(spark) - bytes_before < 1.1 * path.stat().st_size


@pytest.mark.parametrize(
    "name", ["Made\nUp", f"Made\n9,a,9,{JAN}\nUp"], ids=["spans", "encloses"]
)
def test_ingestion_is_idempotent_and_fixed_file_clears_malformed_lines(
    mart, tmp_path, name
):
    path = tmp_path / "a feed.csv"
    text = (
        f'{HEADER}1,A,30,{JAN}\n"2,B,30,{JAN}\n3,"{name}",30,{FEB}\n4,"C\nD",30,never\n'
    )
    path.write_text(text)
    for _ in ("new", "stored"):
        assert land(mart, ATTRIBUTES, path, JAN, FEB) == IngestionStats(4, 2, 1, 1)
        bronze = mart.bronze(ATTRIBUTES)
        assert_same_rows(
            bronze.read().collect(), [("1", "A", "30", JAN), ("3", name, "30", FEB)]
        )
        assert bronze.row_counts() == {JAN: 1, FEB: 1}
        assert [row.line for row in mart.broken_lines(ATTRIBUTES).collect()] == [
            f'"2,B,30,{JAN}'
        ]
    path.write_text(f"{HEADER}2,B,30,{JAN}\n")
    assert land(mart, ATTRIBUTES, path, JAN, FEB) == IngestionStats(1, 1, 0, 0)
    assert mart.broken_lines(ATTRIBUTES).collect() == []


@pytest.mark.parametrize("text", ["", "\n", HEADER])
def test_file_without_records_creates_empty_partition(mart, tmp_path, text):
    (tmp_path / "feed.csv").write_text(text)
    assert land(mart, ATTRIBUTES, tmp_path / "feed.csv", JAN, JAN) == IngestionStats(
        0, 0, 0, 0
    )
    assert mart.bronze(ATTRIBUTES).row_counts() == {JAN: 0}


def test_erased_customers_count_as_ingested_but_are_not_stored(
    spark, mart, tmp_path, many_tasks
):
    mart.record_erased(create_literal_table(spark, [("CUS_2",)], "customer_id string"))
    (tmp_path / "feed.csv").write_text(
        f'{HEADER}1,A,30,{JAN}\n2,B,30,{JAN}\n2,"B\nC",30,{JAN}\n'
    )
    assert land(mart, ATTRIBUTES, tmp_path / "feed.csv", JAN, JAN) == IngestionStats(
        3, 3, 0, 0
    )
    assert mart.bronze(ATTRIBUTES).read().collect() == [("1", "A", "30", JAN)]


def test_invalid_header_does_not_overwrite_existing_partitions(mart, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/a.csv").write_text(f"{HEADER}1,A,30,never\n")
    assert land(mart, ATTRIBUTES, tmp_path / "feed", JAN, JAN) == IngestionStats(
        1, 0, 1, 0
    )
    mtimes_before = get_file_mtimes(mart.root)
    (tmp_path / "feed/b.csv").write_text("a,b,c,d\n1,2,3,4\n")
    with pytest.raises(MalformedLinesError, match="b.csv"):
        land(mart, ATTRIBUTES, tmp_path / "feed", JAN, JAN)
    assert get_file_mtimes(mart.root) == mtimes_before


def test_row_counter_is_exact_when_tasks_rerun_after_executor_loss(spark, tmp_path):
    reading_marker = tmp_path / "reading"
    lost_marker = tmp_path / "lost"

    def wait_for(marker: Path) -> None:
        deadline = time.monotonic() + 120
        while not marker.exists() and time.monotonic() < deadline:
            time.sleep(0.05)

    def block_until_executor_lost(batches):
        reading_marker.touch()
        wait_for(lost_marker)
        return batches

    counter = RowCounter(
        spark.range(0, 10_000, 1, 4), every=F.lit(True), even=F.col("id") % 2 == 0
    )
    shuffled_df = counter.rows.repartition(
        2 * spark.sparkContext.defaultParallelism, "id"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            shuffled_df.mapInArrow(block_until_executor_lost, "id long").collect
        )
        wait_for(reading_marker)
        map_output_tracker = (
            spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
        )
        map_output_tracker.removeOutputsOnExecutor("driver")
        lost_marker.touch()
    assert len(future.result()) == 10_000 < counter._seen.get["every"]
    assert counter.counts() == {"every": 10_000, "even": 5_000}


def test_scan_saves_typed_records_parsed_dates_and_malformed_lines(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text(
        'n,paid\n1,01/02/2023\n"2,02/02/2023\n3,31/1/2023\n4,soon\n'
    )
    main(["scan", f"{tmp_path}/a.csv", f"--save={tmp_path}/out", "--dates=paid"])
    assert capsys.readouterr().out.startswith("3 records read, 1 lines broken\n")
    saved_rows = spark.read.parquet(f"{tmp_path}/out/records").collect()
    assert_same_rows(saved_rows, [(1, FEB), (3, JAN.replace(day=31)), (4, None)])
    assert (
        spark.read.parquet(f"{tmp_path}/out/broken_lines").first().line
        == '"2,02/02/2023'
    )
