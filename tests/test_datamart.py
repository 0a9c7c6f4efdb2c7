"""Datamart tests for merges, reports, rebuilds, month-end closes, erasure and failure recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.cli import main
from lendlake.credit.jobs import bad_rate_curve
from lendlake.features.jobs import (
    TRAINING_TABLE,
    labelled_features,
    load_training_table,
)
from lendlake.folders import Folder
from lendlake.months import END_SETTING
from lendlake.plans import backfill, corrections, jobs
from lendlake.plans.closing import close_month
from lendlake.plans.datamart import Datamart
from lendlake.plans.erasure import erase_customers
from lendlake.plans.job_support import ensure_backfilled
from lendlake.plans.layers import Layers
from lendlake.profiling.columns import profile_tables
from lendlake.runtime import get_shared_folder
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ARRIVAL_COLUMNS,
    ATTRIBUTES,
    FINANCIALS,
    LOANS,
)
from lendlake.sources.literals import create_literal_table
from tests import made_up
from tests.comparing import assert_same_rows
from tests.tables import find_changed_folders, get_file_mtimes, unpacked

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)


@pytest.fixture
def layers(spark, odd_dir, settings):
    with settings({END_SETTING: str(MAR)}):
        yield Layers(spark, odd_dir)


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, tmp_path / "mart")


def contents(mart: Datamart) -> dict[str, list]:
    stores = mart.monthly_stores()
    return {
        store.root.removeprefix(f"{mart.root}/"): store.read().collect()
        for store in stores
    }


def assert_same_contents(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def test_reruns_preserve_corrections_columns_and_label_definition(
    spark, layers, mart, tmp_path
):
    input_dir = str(tmp_path / "in")
    for feed in ALL_FEEDS:
        raw_df = layers.raw(feed)
        raw_df = (
            raw_df.withColumn("fe_21", F.lit("7"))
            if feed.name == "clickstream"
            else raw_df
        )
        raw_df.write.parquet(f"{input_dir}/raw_{feed.name}.parquet")
    jobs.feature_store_backfill(spark, input_dir, mart.root)
    backfill.label_backfill(
        spark, layers.location(LOANS), mart.root, JAN, MAR, dpd=60, mob=3
    )
    uncorrected = mart.feature_store.read().collect()
    for feed in (FINANCIALS, LOANS):
        assert corrections.merge_corrections(
            mart, feed, layers.late(feed), layers.months
        )
    merged = contents(mart)
    assert sorted(map(str, merged["gold/feature_store"])) != sorted(
        map(str, uncorrected)
    )

    before = get_file_mtimes(mart.root)
    bad_rate_curve(spark, input_dir, mart.root).collect()
    bad_rate_curve(spark, mart.root, dpd=60).collect()
    assert get_file_mtimes(mart.root) == before

    jobs.gold_feature_month(spark, input_dir, mart.root, FEB)
    jobs.feature_store_backfill(spark, input_dir, mart.root)
    backfill.label_backfill(spark, layers.location(LOANS), mart.root, FEB, FEB)
    assert_same_contents(contents(mart), merged)
    gold_columns = mart.feature_store.read().columns
    assert "fe_21" in gold_columns and not set(ARRIVAL_COLUMNS) & {
        *gold_columns,
        *mart.label_store.read().columns,
    }
    corrections.rerun_late_months(
        mart, LOANS, layers.raw(LOANS), layers.late(LOANS), layers.months
    )
    assert {
        (row.dpd_threshold, row.mob) for row in mart.label_store.read().collect()
    } == {(60, 3)}
    assert (
        "fe_21" in jobs.gold_feature_month(spark, input_dir, snapshot_date=FEB).columns
    )

    with pytest.raises(ValueError, match="would keep the labels"):
        backfill.build_labels(mart, [FEB], dpd=30)


def test_cli_rebuilds_layers_and_labels(layers, mart, odd_dir, capsys):
    ensure_backfilled(layers, mart)
    expected = contents(mart)
    output_arg = f"--output={mart.root}"
    for layer, table_count in (("silver", 4), ("features", 1)):
        before = get_file_mtimes(mart.root)
        main(["rebuild", layer, output_arg, "--start=2023-02-01", "--end=2023-02-01"])
        changed = find_changed_folders(before, get_file_mtimes(mart.root))
        assert [Path(folder).name for folder in changed] == [
            f"snapshot_date={FEB}"
        ] * table_count
    assert_same_contents(contents(mart), expected)

    main(["rebuild", "labels", output_arg, "--dpd=60", "--mob=3", "--months-per-job=2"])
    main(
        [
            "merge",
            "loans",
            f"{odd_dir}/late_loans.parquet",
            output_arg,
            "--end=2023-03-01",
        ]
    )
    assert {
        (row.dpd_threshold, row.mob) for row in mart.label_store.read().collect()
    } == {(60, 3)}
    capsys.readouterr()
    main(
        [
            "run",
            "bad_rate_curve",
            f"--data={mart.root}",
            "--dpd=100000",
            "--cutoff=2024-01-01",
        ]
    )
    assert "| 0.0|" in capsys.readouterr().out.replace("    ", "")
    with pytest.raises(SystemExit, match="takes no mob"):
        main(["run", "roll_rates", f"--data={mart.root}", "--mob=3"])


def test_month_close_is_resumable_and_idempotent(
    spark, layers, mart, tmp_path, monkeypatch
):
    locations = {feed.name: layers.location(feed) for feed in ALL_FEEDS}
    received_at = F.lit("2023-03-31 23:59:59").cast("timestamp_ntz")
    late_dfs = {
        f: layers.late(f).withColumn("received_at", received_at)
        for f in (FINANCIALS, LOANS)
    }
    baseline_mart = Datamart(spark, tmp_path / "other")
    for target_mart in (mart, baseline_mart):
        ensure_backfilled(layers, target_mart, FEB)
    close_month(baseline_mart, locations, late_dfs, MAR)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "gold_feature_store", lambda *args: 1 / 0)
        close_month(mart, locations, late_dfs, MAR)
    close_month(mart, locations, late_dfs, MAR)
    steps = close_month(mart, locations, late_dfs, MAR)
    assert {month for step in steps for month in step.months} == {MAR}
    assert_same_contents(contents(mart), contents(baseline_mart))


def test_erasure_is_resumable_and_removes_all_pii(
    spark, layers, mart, tmp_path, monkeypatch
):
    # A synthetic customer with an attributes record, a malformed line and a published row.
    row = {
        "customer_id": "4242",
        "full_name": "Made Up",
        "age": "30",
        "snapshot_date": str(FEB),
    }
    extra_csv = made_up.write_csv(tmp_path / "extra.csv", [row])
    with open(extra_csv, "a") as file:
        file.write(f'"CUS_4242,Made Up,30,{FEB}\n"CUS_5,Other,30,{FEB}\n')
    ensure_backfilled(layers, mart)
    expected = contents(mart)

    def ingest_attributes() -> None:
        backfill.build_bronze_and_silver(
            mart, ATTRIBUTES, [layers.location(ATTRIBUTES), extra_csv], [FEB]
        )

    ingest_attributes()
    requests_df = create_literal_table(
        spark, [("4242",), (None,)], "customer_id string"
    )
    mart.publish(
        "gold/serving",
        create_literal_table(spark, [("CUS_4242",)], "customer_id string"),
    )
    before = get_file_mtimes(mart.root)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_notes", lambda folder, metadata: 1 / 0)
        erase_customers(mart, requests_df)
    erase_customers(mart, requests_df)
    changed = find_changed_folders(before, get_file_mtimes(mart.root))
    assert {name for name in changed if "snapshot_date" in name} == {
        f"{layer}/attributes/snapshot_date={FEB}" for layer in ("bronze", "silver")
    }

    ingest_attributes()
    assert erase_customers(mart, requests_df).count() == 0
    assert_same_contents(contents(mart), expected)
    assert mart.published()["gold/serving"].count() == 0
    assert {row.line for row in mart.broken_lines(ATTRIBUTES).collect()} == {
        None,
        f'"CUS_5,Other,30,{FEB}',
    }
    files = [path for path in Path(mart.root).rglob("*") if path.is_file()]
    assert not [path for path in files if b"Made Up" in unpacked(path)]


def test_failed_publish_preserves_existing_table(spark, mart):
    mart.publish("gold/serving", spark.range(3))
    failing_df = spark.range(9).filter(
        "id < 8 OR raise_error('made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        mart.publish("gold/serving", failing_df)
    assert mart.published()["gold/serving"].count() == 3
    assert mart.publish("gold/serving", spark.range(5).filter("id > 9")).count() == 0


def test_load_training_table_reads_published_table(spark, layers, mart):
    ensure_backfilled(layers, mart)
    labelled_features(spark, mart.root, mart.root)
    files = load_training_table(Layers(spark, mart.root)).inputFiles()
    assert files and all(TRAINING_TABLE in path for path in files)


def test_profiling_leaves_no_pii_on_disk(spark):
    person = ("Zyxwv Madeup", "000-11-2222", "30")
    people_df = create_literal_table(
        spark, [person], "name string, ssn string, age string"
    )
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(folder.rglob("*"))
    assert (
        profile_tables({"people": people_df})
        .filter("top_value = 'Zyxwv Madeup'")
        .count()
        == 1
    )
    new_contents = [
        path.read_bytes() for path in set(folder.rglob("*")) - before if path.is_file()
    ]
    assert not [data for data in new_contents if b"Zyxwv" in data or b"000-11" in data]
