"""Tests for backfills, restarts and late-arriving corrections on synthetic dirty data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from lendlake.months import FIRST_MONTH, LAST_MONTH, REPORTING_MONTHS
from lendlake.plans import backfill, corrections
from lendlake.plans.datamart import Datamart
from lendlake.plans.job_support import fill_missing_silver
from lendlake.plans.jobs import stage_row_audit
from lendlake.plans.layers import Layers
from lendlake.sources.feeds import ATTRIBUTES, FEATURE_FEEDS, FINANCIALS, LOANS
from lendlake.sources.snapshots import SnapshotStore
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import find_changed_folders, get_file_mtimes

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)


class Stopped(Exception):
    """Simulates the application being killed."""


@pytest.fixture
def layers(spark, odd_dir):
    return Layers(spark, odd_dir)


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, tmp_path / "mart")


@pytest.fixture
def run(spark, layers, mart):
    locations = {feed.name: layers.location(feed) for feed in FEATURE_FEEDS}

    def run_feature_backfill(start=FIRST_MONTH, end=LAST_MONTH, **options):
        return backfill.feature_backfill(
            spark, locations, mart.root, start, end, **options
        )

    return run_feature_backfill


def test_monthly_backfills_match_full_range_and_rerun_rewrites_only_its_partitions(
    run, mart, layers
):
    for month in (MAR, JAN, FEB):
        run(month, month)
    expected = layers.feature_store().filter(F.col("snapshot_date") <= MAR).collect()
    assert_same_rows(mart.feature_store.read().collect(), expected)

    before = get_file_mtimes(mart.root)
    report = run("2023-02-15", FEB)
    changed = find_changed_folders(before, get_file_mtimes(mart.root))
    assert len(changed) == 7
    assert {Path(folder).name for folder in changed} == {f"snapshot_date={FEB}"}
    assert report.row_count == len(expected)
    assert_same_rows(mart.feature_store.read().collect(), expected)


def test_report_matches_audit_and_pii_stays_in_bronze(spark, run, mart, odd_dir):
    report = run()
    audit = {row[:3]: row for row in stage_row_audit(spark, odd_dir).collect()}
    for step in report.steps:
        for month in REPORTING_MONTHS:
            row = audit.pop((step.layer, step.table, month))
            assert step.saved[month] == row.rows_out
            assert step.layer == "bronze" or step.loaded[month] == row.rows_in
    assert not audit
    assert report.schema == mart.feature_store.read().schema

    for path in (mart.silver(ATTRIBUTES).root, mart.feature_store.root):
        assert not {"full_name", "ssn"} & set(
            spark.read.option("mergeSchema", True).parquet(path).columns
        )


def test_reversed_date_range_leaves_store_empty(run):
    report = run(MAR, JAN)
    assert (report.steps, report.row_count, len(report.schema)) == ([], 0, 46)


def test_backfill_resumes_after_crash_and_skips_completed_months(
    run, mart, layers, monkeypatch
):
    original_replace = SnapshotStore.replace
    gold_batches = []

    def crash_on_february(store, rows, months, **options):
        if store.root == mart.feature_store.root:
            gold_batches.append(months)
            if FEB in months:
                raise Stopped
        return original_replace(store, rows, months, **options)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "replace", crash_on_february)
        run("2022-12-01", MAR, run_id="nightly", months_per_job=2)
    assert gold_batches == [[date(2022, 12, 1), JAN], [FEB, MAR]]

    (step,) = run("2022-12-01", MAR, run_id="nightly", months_per_job=2).steps
    assert (step.table, step.months) == ("feature_store", [FEB, MAR])
    expected_df = layers.feature_store().filter(F.col("snapshot_date") <= MAR)
    assert_same_rows(
        mart.feature_store.read([JAN, FEB, MAR]).collect(), expected_df.collect()
    )


def test_backfill_handles_missing_and_extra_columns(spark, mart, tmp_path):
    key = {"Customer_ID": "7", "snapshot_date": "2023-01-01"}
    financials = {
        name.title(): value for name, value in made_up.VALID_FINANCIALS.items()
    }
    rows = {
        "attributes": {
            "Name": "Made Up",
            "Age": "30_",
            "SSN": "000-11-2222",
            "Occupation": "Clerk",
            **key,
        },
        "financials": {"branch": "north", **financials, "Customer_Id": "CUS_7"},
        "clickstream": {
            "fe_2": "4.9",
            "fe_21": "007",
            "branch": "web",
            "page.views": "3",
            **key,
        },
    }
    locations = {
        name: made_up.write_csv(tmp_path / f"{name}.csv", [row])
        for name, row in rows.items()
    }
    backfill.feature_backfill(spark, locations, mart.root, JAN, JAN)

    gold_row = mart.feature_store.read().first().asDict()
    assert not {"fe_1", "Name", "ssn"} & set(gold_row)
    expected = {
        "fe_2": 4,
        "fe_21": "007",
        "page.views": "3",
        "branch": "web",
        "financials_branch": "north",
    }
    assert (
        gold_row.items()
        >= {
            **expected,
            "customer_id": "CUS_7",
            "interest_rate": 12.5,
            "age": 30,
        }.items()
    )


def test_label_backfill_respects_dpd_and_mob(spark, layers, mart):
    backfill.label_backfill(
        spark, layers.location(LOANS), mart.root, JAN, MAR, dpd=60, mob=3
    )
    loans = layers.silver(LOANS).filter(F.col("snapshot_date") <= MAR).collect()
    expected = [
        (r.loan_id, r.customer_id, r.snapshot_date, int(r.dpd >= 60), 60, 3)
        for r in loans
        if r.mob == 3
    ]
    assert {label for *_, label, _, _ in expected} == {0, 1}
    assert_same_rows(mart.label_store.read().collect(), expected)


def test_monthly_rebuild_rejects_mid_month_date(spark, mart):
    with pytest.raises(ValueError, match="first of its month"):
        backfill.rebuild_feature_month(spark, mart.root, "2023-01-15")


def test_late_data_rerun_matches_full_backfill_and_rewrites_only_affected_partitions(
    spark, run, layers, mart, odd_dir
):
    run()
    late_df = layers.late(FINANCIALS).filter("snapshot_date = '2023-02-01'")
    before = get_file_mtimes(mart.root)
    for _ in range(2):
        corrections.rerun_late_months(mart, FINANCIALS, layers.raw(FINANCIALS), late_df)
    tables = ["bronze/financials", "silver/financials", "gold/feature_store"]
    assert find_changed_folders(before, get_file_mtimes(mart.root)) == {
        f"{t}/snapshot_date={FEB}" for t in tables
    }

    class LayersWithLateData(Layers):
        def raw(self, feed):
            df = layers.raw(feed)
            return (
                df.unionByName(corrections.as_feed_rows(late_df))
                if feed == FINANCIALS
                else df
            )

    assert_same_rows(
        mart.feature_store.read().collect(),
        LayersWithLateData(spark, odd_dir).feature_store().collect(),
    )


def test_upsert_handles_split_replayed_and_out_of_order_batches(layers, mart, odd_dir):
    fill_missing_silver(layers, mart, [FINANCIALS])
    late_df = layers.late(FINANCIALS)
    is_recent = F.col("received_at") > "2024-07-01 00:00:00"
    for batch_df in (
        late_df.filter(is_recent),
        late_df.filter(~is_recent),
        late_df.filter("record_id < 40"),
    ):
        corrections.merge_corrections(mart, FINANCIALS, batch_df)
    assert_matches_sql(
        mart.silver(FINANCIALS).read().drop("received_at"), odd_dir, "financials_upsert"
    )


def test_upsert_rewrites_only_partitions_with_valid_records(layers, mart):
    fill_missing_silver(layers, mart, [FINANCIALS])
    before = get_file_mtimes(mart.root)
    rate_valid_only_in_march = F.when(
        F.col("snapshot_date") == "2023-03-01", "5"
    ).otherwise("0")
    late_df = layers.late(FINANCIALS).withColumn(
        "interest_rate", rate_valid_only_in_march
    )
    assert corrections.merge_corrections(mart, FINANCIALS, late_df) == [MAR]
    assert corrections.merge_corrections(mart, FINANCIALS, late_df) == []
    changed = find_changed_folders(before, get_file_mtimes(mart.root))
    assert changed - {"silver/financials"} == {f"silver/financials/snapshot_date={MAR}"}


def test_merge_loan_corrections_is_idempotent(layers, mart):
    fill_missing_silver(layers, mart, [LOANS])
    backfill.build_labels(mart, REPORTING_MONTHS)
    states = []
    for _ in range(2):
        corrections.merge_loan_corrections(mart, layers.late(LOANS))
        states.append(
            [store.read().collect() for store in (mart.silver(LOANS), mart.label_store)]
        )
    assert any(row.previous_label not in (None, row.label) for row in states[0][1])
    for first, second in zip(*states):
        assert_same_rows(second, first)
