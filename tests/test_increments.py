"""Tests for monthly partition appends and incremental layer updates, using synthetic data."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.folders import Folder
from lendlake.months import END_SETTING
from lendlake.plans import backfill, feature_joins
from lendlake.plans.datamart import Datamart
from lendlake.plans.freshness import Lineage
from lendlake.sources import snapshots
from lendlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import SnapshotStore
from lendlake.streaming.jobs import stream_uploads_to_gold
from tests import made_up
from tests.comparing import assert_same_rows
from tests.marts import (
    FEB,
    JAN,
    MONTHS,
    Stopped,
    assert_consistent_with_bronze,
    feeds,
    row,
    upload,
)
from tests.tables import get_data_file_mtimes

SCHEMA = "name string, snapshot_date date"
OLD = [("a", JAN)]
NEW = [("b", JAN), ("b", JAN), ("c", FEB)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_append_preserves_existing_files_and_is_idempotent(spark, tmp_path, fmt):
    store = SnapshotStore(spark, tmp_path, SCHEMA, fmt)
    store.replace(create_literal_table(spark, OLD, SCHEMA), [JAN])
    before = get_data_file_mtimes(tmp_path)
    base_version = store.snapshots()[JAN].version
    extra_column_df = create_literal_table(spark, NEW, SCHEMA).selectExpr(
        "'x' AS extra", "*"
    )
    assert store.append(extra_column_df, MONTHS, "one") == {JAN: 2, FEB: 1}
    assert get_data_file_mtimes(tmp_path).items() > before.items()
    increments = store.snapshots()[JAN].since(base_version)
    assert store.added({JAN: increments}).collect() == [("x", "b", JAN)] * 2

    for _ in ("before", "after compaction"):
        assert store.append(extra_column_df, MONTHS, "one") == {}
        assert_same_rows(
            store.read().collect(), [("a", JAN, None), *[(*x, "x") for x in NEW]]
        )
        assert store.row_counts() == {JAN: 3, FEB: 1}
        store.compact()
    assert store.snapshots()[JAN].since(base_version) is None


def test_append_recovers_from_failure_at_any_step(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, tmp_path, SCHEMA)
    df = create_literal_table(spark, NEW, SCHEMA)
    store.replace(create_literal_table(spark, OLD, SCHEMA), MONTHS)
    for fail_at in count():
        step_counter = count()

        def inject_failure(func):
            def wrapper(*args):
                if next(step_counter) >= fail_at:
                    raise Stopped
                func(*args)

            return wrapper

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "write_note", inject_failure(Folder.write_note))
            patch.setattr(Folder, "move", inject_failure(Folder.move))
            try:
                store.append(df, MONTHS, f"try-{fail_at}")
                break
            except Stopped:
                assert store.read([JAN]).count() == store.row_counts()[JAN]
        store.append(df, MONTHS, f"try-{fail_at}")
    assert fail_at > 6
    for result_df in (store.read(), spark.read.parquet(store.root)):
        assert_same_rows(result_df.collect(), OLD + NEW * (fail_at + 1))


def test_partition_is_compacted_after_max_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_ADDITIONS", 2)
    store = SnapshotStore(spark, tmp_path, SCHEMA)
    for _ in range(3):
        store.append(create_literal_table(spark, OLD, SCHEMA), [JAN])
    assert (
        len(get_data_file_mtimes(tmp_path)) == 2 and store.read().collect() == OLD * 3
    )


def test_uploads_rewrite_only_affected_keys_and_match_full_rebuild(
    spark, tmp_path, settings, monkeypatch
):
    tables = feeds(range(1, 301))
    tables["raw_clickstream"] += [row(CLICKSTREAM, 7)] * 500 + [
        row(CLICKSTREAM, 400)
    ] * 2
    input_dir = tmp_path / "in"
    mart = Datamart(spark, tmp_path / "mart")

    def write_input(name: str, rows: list[dict]) -> None:
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        path = input_dir / f"{name}.parquet" / f"{rows[0].get('file_id')}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, made_up.SCHEMAS[name]), path)

    def ingest_and_count(*files: dict) -> int:
        write_input("feed_files", list(files))
        before = get_data_file_mtimes(mart.root)
        with settings({END_SETTING: str(FEB)}):
            stream_uploads_to_gold(spark, str(input_dir), mart.root)
        after = get_data_file_mtimes(mart.root)
        assert {
            x for x in before.items() if "feature_store" not in x[0]
        } <= after.items()
        new_gold_files = [
            path for path in after.keys() - before.keys() if "feature_store" in path
        ]
        return sum(
            pq.read_metadata(Path(mart.root, path)).num_rows for path in new_gold_files
        )

    for name, rows in tables.items():
        write_input(name, rows)
    ingest_and_count(upload(0, LOANS, [row(LOANS, 401)]))
    base_rows = spark.read.parquet(mart.feature_store.root).collect()

    # Customer 7 has 501 rows and gets one more. Customer 400's two rows are updated with financials.
    clicks = [row(CLICKSTREAM, 7), row(CLICKSTREAM, None), row(CLICKSTREAM, 401, FEB)]
    financials = [
        row(FINANCIALS, 400),
        row(FINANCIALS, 999),
        row(FINANCIALS, 8, interest_rate="0"),
    ]
    assert (
        ingest_and_count(
            upload(1, CLICKSTREAM, clicks), upload(2, FINANCIALS, financials)
        )
        == 5
    )

    monkeypatch.setattr(feature_joins, "NAMED_IN_SCANS", 1)
    attributes = [
        row(ATTRIBUTES, 400),
        row(ATTRIBUTES, 400, age="31"),
        row(ATTRIBUTES, 401, FEB),
    ]
    clicks = [row(CLICKSTREAM, 400), row(CLICKSTREAM, None)]
    assert (
        ingest_and_count(
            upload(3, ATTRIBUTES, attributes), upload(4, CLICKSTREAM, clicks)
        )
        == 8
    )
    assert_consistent_with_bronze(mart)
    assert_same_rows(spark.read.parquet(mart.feature_store.root).collect(), base_rows)

    monkeypatch.setattr(backfill, "MAX_PATCHES", 2)
    assert ingest_and_count(upload(5, CLICKSTREAM, [row(CLICKSTREAM, 9, FEB)])) == 302
    patched_rows = mart.feature_store.read().collect()
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert mart.feature_store.compact() == [JAN]
    parquet_df = spark.read.parquet(mart.feature_store.root).select(
        mart.feature_store.read().columns
    )
    assert_same_rows(parquet_df.collect(), patched_rows)
    assert not Lineage(mart).everything_stale()
