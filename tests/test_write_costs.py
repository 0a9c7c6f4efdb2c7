"""Test that large tables are written without extra shuffles or sorts to control file layout."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake.features import point_in_time
from lendlake.plans import backfill, corrections, refresh
from lendlake.plans.datamart import Datamart
from lendlake.plans.erasure import erase_customers
from lendlake.plans.layers import Layers
from lendlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FEATURE_FEEDS, FINANCIALS
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import (
    COMPRESSION_OPTIONS,
    MAX_OPEN_FILES_SETTING,
    SnapshotStore,
)
from lendlake.streaming.layers import FeedMedallionStream
from tests import made_up, marts
from tests.marts import FEB, JAN, MONTHS
from tests.tables import get_physical_plan, unpacked


@pytest.fixture
def layers(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("feeds")
    return Layers(spark, made_up.write_tables(input_dir, marts.feeds(range(1, 31))))


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, tmp_path / "mart")


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every SnapshotStore write."""
    original_save = SnapshotStore._save
    captured_plans = []

    def capture_plan_and_save(store, df, *args):
        captured_plans.append(get_physical_plan(df))
        original_save(store, df, *args)

    monkeypatch.setattr(SnapshotStore, "_save", capture_plan_and_save)
    return captured_plans


def test_ingestion_and_erasure_do_not_shuffle_full_feed(
    spark, layers, mart, plans, many_tasks
):
    backfill.land(mart, CLICKSTREAM, layers.location(CLICKSTREAM), JAN, FEB)
    erase_customers(mart, create_literal_table(spark, [("7",)], "customer_id string"))
    assert mart.bronze(CLICKSTREAM).row_counts() == {JAN: 29, FEB: 29}
    assert len(plans) == 2 and not any("REBALANCE" in plan for plan in plans)
    assert int(spark.conf.get(MAX_OPEN_FILES_SETTING)) >= 24


def test_erasure_preserves_bronze_compression(spark, layers, mart):
    backfill.land(mart, FINANCIALS, layers.location(FINANCIALS), JAN, FEB)
    erase_customers(mart, create_literal_table(spark, [("7",)], "customer_id string"))
    files = list(Path(mart.bronze(FINANCIALS).root).glob("*/part-*"))
    decompressed = list(map(unpacked, files))
    assert sum(len(text.splitlines()) - 1 for text in decompressed) == 58
    assert 2 * sum(path.stat().st_size for path in files) < sum(map(len, decompressed))


def test_reads_uncompressed_csv_partition_with_compressed_appends(
    spark, mart, monkeypatch
):
    store = mart.store("bronze/notes", "note string, snapshot_date date")
    df = create_literal_table(
        spark, [('two\r\n"lines"', JAN)], "note string, snapshot_date date"
    )
    with monkeypatch.context() as patch:
        patch.setitem(COMPRESSION_OPTIONS, "csv", {})
        store.replace(df, [JAN])
    store.append(df, [JAN])
    assert {path.suffix for path in Path(store.path(JAN)).glob("[ap]*")} == {
        ".csv",
        ".gz",
    }
    assert store.read().collect() == df.collect() * 2


def test_silver_and_gold_use_zstd_compression(spark, layers, mart):
    locations = {feed.name: layers.location(feed) for feed in FEATURE_FEEDS}
    backfill.feature_backfill(spark, locations, mart.root, JAN, FEB)
    for store in (mart.silver(FINANCIALS), mart.feature_store):
        footers = map(pq.read_metadata, Path(store.root).glob("*/part-*"))
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def test_large_batch_is_written_to_silver_without_shuffle(
    spark, layers, mart, plans, many_tasks
):
    stream = FeedMedallionStream(spark, f"{mart.root}/streams/feeds", mart)
    files = [(CLICKSTREAM.name, layers.raw(CLICKSTREAM).inputFiles()[0])]
    for batch_id in (0, 1):
        stream.write(
            create_literal_table(spark, files, "feed string, path string"), batch_id
        )
    assert mart.silver(CLICKSTREAM).row_counts() == {JAN: 60, FEB: 60}
    non_gold_plans = [
        plan for plan in plans if "annual_income" not in plan and "fe_1" in plan
    ]
    assert (
        len(non_gold_plans) >= 4
        and sum("REBALANCE" not in plan for plan in non_gold_plans) == 4
    )


def test_merge_shuffles_only_rows_it_may_replace(layers, mart, plans, many_tasks):
    backfill.build_bronze_and_silver(
        mart, FINANCIALS, layers.location(FINANCIALS), MONTHS
    )
    metadata_exprs = (
        "1L AS record_id",
        "TIMESTAMP_NTZ'2023-03-01 00:00:00' AS received_at",
    )
    late_df = (
        layers.raw(FINANCIALS)
        .filter("customer_id = '7'")
        .selectExpr("*", *metadata_exprs)
    )
    assert corrections.merge_into_silver(mart, FINANCIALS, late_df, MONTHS) == [
        JAN,
        FEB,
    ]
    assert "REBALANCE" not in plans[-1] and "_bitmap_word" in plans[-1]
    silver_df = mart.silver(FINANCIALS).read()
    assert (silver_df.count(), silver_df.filter("record_id = 1").count()) == (60, 2)


def test_large_feature_join_is_written_without_rebalance(
    spark, layers, mart, plans, monkeypatch
):
    monkeypatch.setattr(backfill, "REBALANCED_ROWS", 59)
    locations = {feed.name: layers.location(feed) for feed in FEATURE_FEEDS}
    assert (
        backfill.feature_backfill(spark, locations, mart.root, JAN, FEB).row_count == 60
    )
    assert "Join" in plans[-1] and "REBALANCE" not in plans[-1]


def test_refresh_hashes_rows_to_binary_digests(spark):
    df = spark.range(3).selectExpr("id % 2 AS value")
    digests = [
        bytes(row.digest)
        for row in refresh._hash_rows("table", df, "NULL", 1).collect()
    ]
    assert list(map(len, digests)) == [32] * 3 and len(set(digests)) == 2


def test_training_table_shuffles_only_snapshots_required_by_loans(
    spark, layers, monkeypatch
):
    schema = (
        "loan_id string, customer_id string, loan_start_date date, mob int, dpd int"
    )
    loans = [("a", "CUS_7", JAN.replace(day=20), 6, 0), ("b", "CUS_8", FEB, 6, 90)]
    original_with_known = point_in_time.with_known
    row_counts = []

    def count_rows_and_join(spine, silver, at):
        row_counts.extend(df.count() for df in silver.values())
        return original_with_known(spine, silver, at)

    monkeypatch.setattr(point_in_time, "with_known", count_rows_and_join)
    feeds = map(layers.silver, (FINANCIALS, ATTRIBUTES, CLICKSTREAM))
    train_df = point_in_time.labelled_features(
        create_literal_table(spark, loans, schema), *feeds
    )
    dates_df = train_df.select(
        "loan_id", "financials_date", "attributes_date", "clickstream_date"
    )
    assert sorted(dates_df.collect()) == [("a", JAN, JAN, JAN), ("b", FEB, FEB, FEB)]
    assert row_counts == [2, 2]
