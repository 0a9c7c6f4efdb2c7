"""Tests that erasure covers every datamart table and survives job reruns, using synthetic data."""

from __future__ import annotations

import inspect
import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from lendlake.catalog import discover_jobs
from lendlake.months import END_SETTING, START_SETTING
from lendlake.plans.datamart import Datamart
from lendlake.plans.erasure import erase_customers
from lendlake.plans.freshness import Lineage
from lendlake.plans.layers import Layers
from lendlake.runtime import run_concurrently
from lendlake.sources.feeds import ALL_FEEDS, FINANCIALS, LOANS
from lendlake.sources.literals import create_literal_table
from lendlake.streaming.sinks import ChangeLog
from tests import made_up
from tests.comparing import assert_same_rows
from tests.marts import FEB, JAN, feeds, row, upload
from tests.tables import get_file_mtimes, unpacked

ERASED_CUSTOMER_ID = 987654

# These jobs write to the shared layers, so they run sequentially. The rest write their own tables.
LAYER_JOBS = (
    "stream_uploads_to_gold feature_store_backfill bucketed_feature_store label_store_backfill"
    " bronze_feature_ingest bronze_loans silver_attributes silver_financials silver_clickstream"
    " silver_loans gold_feature_month gold_label_store store_inventory late_rows_rerun"
    " snapshot_replace financials_upsert label_store_merge datamart_month_close"
    " stream_feeds_to_gold"
).split()


def find_files_with_erased_customer(root: str) -> list[str]:
    def read_as_text(path: Path) -> str:
        if path.suffix == ".parquet":
            return str(pq.ParquetFile(path).read().to_pylist())
        return unpacked(path).decode(errors="replace")

    files = [
        x
        for x in Path(root).rglob("*")
        if x.is_file() and "erased_customers" not in x.parts
    ]
    identifiers = [
        f"CUS_{ERASED_CUSTOMER_ID}",
        f"{ERASED_CUSTOMER_ID},",
        f"'{ERASED_CUSTOMER_ID}'",
        f"Up {ERASED_CUSTOMER_ID}",
        f"LN{ERASED_CUSTOMER_ID % 1000}",
    ]
    contents = {str(path.relative_to(root)): read_as_text(path) for path in files}
    return [
        name
        for name, text in contents.items()
        if any(identifier in text for identifier in identifiers)
    ]


def requests(spark):
    return create_literal_table(
        spark, [(str(ERASED_CUSTOMER_ID),)], "customer_id string"
    )


def test_erasure_covers_all_tables_and_survives_job_reruns(spark, tmp_path, settings):
    customers = [1, 2, 3, 4, ERASED_CUSTOMER_ID]
    tables = feeds(customers)
    tables["raw_financials"].append(
        row(FINANCIALS, ERASED_CUSTOMER_ID, interest_rate="0")
    )
    for feed in (FINANCIALS, LOANS):
        tables[f"late_{feed.name}"] = [
            row(feed, customer, FEB)
            | {"record_id": n, "received_at": datetime(2023, 2, 2)}
            for n, customer in enumerate(customers)
        ]
    tables["raw_financials"] += [
        row(FINANCIALS, n, JAN.replace(2022, 7)) for n in customers
    ]
    tables["feed_files"] = [
        upload(
            n,
            feed,
            [row(feed, 1), row(feed, ERASED_CUSTOMER_ID)],
            f'"{ERASED_CUSTOMER_ID},broken',
        )
        for n, feed in enumerate(ALL_FEEDS)
    ]
    input_dir = made_up.write_tables(tmp_path / "in", tables)
    mart = Datamart(spark, tmp_path / "mart")
    jobs = {
        n: x
        for n, x in discover_jobs().items()
        if "output_dir" in inspect.signature(x).parameters
    }
    independent_jobs = sorted(jobs.keys() - LAYER_JOBS)

    def run_job(name: str) -> list:
        return jobs[name](spark, input_dir, mart.root).collect()

    period = {START_SETTING: "2022-07-01", END_SETTING: str(FEB)}
    with settings(period | {"spark.sql.shuffle.partitions": "2"}):
        run_job(LAYER_JOBS[0])
        before = dict(
            zip(independent_jobs, run_concurrently(spark, run_job, independent_jobs))
        )
        affected_dirs = {
            "/".join(Path(x).parts[:2])
            for x in find_files_with_erased_customer(mart.root)
        }
        assert (
            len(affected_dirs) > 20
            and {"streams/label_pairs", "streams/current_finances"} <= affected_dirs
        )
        secret_paths = list(Path(mart.root).glob("streams/*/_SECRET"))
        secrets = [json.loads(path.read_text()) for path in secret_paths]
        stale = Lineage(mart).everything_stale()

        erase_customers(mart, requests(spark))
        assert find_files_with_erased_customer(mart.root) == []
        assert Lineage(mart).everything_stale() == stale
        assert (
            Layers(spark, mart.root).feature_store().select("fe_1").distinct().count()
            == 4
        )
        assert [path.read_text() for path in secret_paths] == ["{}"] * 3
        for path, secret in zip(secret_paths, secrets):
            options = {"joinSide": "left"} if "pairs" in path.parent.name else {}
            state_df = spark.read.load(
                f"{path.parent}/{secret['checkpoint']}", "statestore", **options
            )
            assert state_df.count() >= 5 and "CUS_" not in str(state_df.collect())
        mtimes_after_erasure = get_file_mtimes(mart.root)
        assert erase_customers(mart, requests(spark)).count() == 0
        assert get_file_mtimes(mart.root) == mtimes_after_erasure

        after = dict(
            zip(independent_jobs, run_concurrently(spark, run_job, independent_jobs))
        )
        assert find_files_with_erased_customer(mart.root) == []
        for name in LAYER_JOBS:
            jobs[name](spark, input_dir, mart.root)
            assert find_files_with_erased_customer(mart.root) == [], name
    for name in (
        "stream_financials_upsert",
        "stream_label_feature_join",
        "stream_gold_features",
    ):
        assert_same_rows(
            after[name],
            [x for x in before[name] if str(ERASED_CUSTOMER_ID) not in x.customer_id],
        )


def test_erasure_covers_both_compacted_change_log_copies_and_staged_rows(
    spark, tmp_path
):
    mart = Datamart(spark, tmp_path)
    schema = "customer_id string, version int"
    log = ChangeLog(
        spark, f"{tmp_path}/streams/any/changes", schema, ["customer_id"], 1
    )
    for batch_id, ids in enumerate([(1, ERASED_CUSTOMER_ID), (ERASED_CUSTOMER_ID,)]):
        log.append(
            create_literal_table(spark, [(f"CUS_{n}", batch_id) for n in ids], schema),
            batch_id,
        )
        log.fold_if_due()
    staging_path = f"{mart.silver(LOANS).root}/_staging/snapshot_date={JAN}"
    log.current().write.parquet(staging_path)
    erase_customers(mart, requests(spark))
    assert find_files_with_erased_customer(mart.root) == []
    assert log.current().collect() == log.read().collect() == [("CUS_1", 0)]
