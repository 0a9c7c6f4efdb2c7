"""Test that streaming matches batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import random
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from lendlake.folders import Folder
from lendlake.plans.jobs import feature_store_backfill
from lendlake.sources.literals import create_literal_table
from lendlake.sources.tables import BATCH_BYTES_SETTING
from lendlake.streaming import jobs
from lendlake.streaming.layers import FinancialsValidation, UploadLanding
from lendlake.streaming.sinks import AppendTable, ChangeLog
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import get_bytes_read, get_file_mtimes

STREAMED_TABLES = {
    "stream_file_landing": ["feed_files"],
    "stream_silver_financials": ["raw_financials"],
    "stream_gold_features": ["raw_clickstream"],
    "stream_financials_upsert": ["late_financials"],
    "stream_label_feature_join": ["raw_loans", "raw_financials"],
    "stream_bad_rate_curve": ["raw_loans"],
    "stream_loan_status": ["raw_loans"],
    "stream_late_arrivals": ["late_financials", "late_loans"],
}


def write_input_batches(input_dir: Path, streamed: list[str], num_batches: int = 3):
    """Write the dirty test tables, yielding the batch index after each batch.

    Tables in `streamed` are split into randomly ordered batches. The rest are written in full
    with the first batch.
    """
    tables = made_up.generate_dirty_tables()
    for name, rows in tables.items():
        (input_dir / f"{name}.parquet").mkdir(parents=True)
        random.Random(len(name)).shuffle(rows)
    for batch in range(num_batches):
        for name, rows in tables.items():
            if name in streamed or batch == 0:
                table = pa.Table.from_pylist(
                    rows[batch::num_batches] if name in streamed else rows,
                    made_up.SCHEMAS[name],
                )
                pq.write_table(
                    table, input_dir / f"{name}.parquet" / f"part-{batch}.parquet"
                )
        yield batch


def fail_at_commit(monkeypatch, commit_index: int = 0) -> None:
    """Make the given commit and all later ones fail after the batch's data has been written."""
    original_write_note = Folder.write_note
    commit_counter = count()

    def failing_write_note(folder, name, metadata):
        if name.startswith("_commits") and next(commit_counter) >= commit_index:
            raise RuntimeError("made-up crash")
        original_write_note(folder, name, metadata)

    monkeypatch.setattr(Folder, "write_note", failing_write_note)


def test_stateful_stream_recovers_from_crash_between_write_and_checkpoint(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    real_append = AppendTable.append

    def append_then_crash(*args, **kwargs):
        real_append(*args, **kwargs)
        raise RuntimeError("made-up crash")

    for batch in write_input_batches(input_dir, ["raw_loans"]):
        if batch == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(AppendTable, "append", append_then_crash)
                jobs.stream_bad_rate_curve(spark, str(input_dir), output_dir)
        else:
            result = jobs.stream_bad_rate_curve(spark, str(input_dir), output_dir)
    assert_matches_sql(result, odd_dir, "stream_bad_rate_curve")


def test_silver_and_quarantine_outputs_match_batch_results(spark, odd_dir, tmp_path):
    jobs.stream_silver_financials(spark, odd_dir, str(tmp_path))
    stream = FinancialsValidation(spark, f"{tmp_path}/streams/silver_financials")
    assert_matches_sql(stream.silver.read(), odd_dir, "silver_financials")
    assert_matches_sql(stream.quarantine.read(), odd_dir, "financials_quarantine")


def test_malformed_lines_in_duplicate_upload_are_quarantined_once(spark, tmp_path):
    upload = {
        "feed": "loans",
        "file_name": "a.csv",
        "content": 'loan_id\n\nx"y\n"open\nfine',
    }
    input_dir = made_up.write_tables(
        tmp_path / "in", {"feed_files": [upload | {"file_id": n} for n in (1, 2)]}
    )
    jobs.stream_file_landing(spark, input_dir, str(tmp_path))
    malformed_df = UploadLanding(
        spark, f"{tmp_path}/streams/file_landing"
    ).broken.read()
    assert_same_rows(
        malformed_df.drop("feed").collect(), [(1, 3, 'x"y'), (1, 4, '"open')]
    )


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    schema = "key string, version int"
    log = ChangeLog(spark, f"{tmp_path}/log", schema, ["key"])
    log.append(create_literal_table(spark, [("a", 1)], schema), 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        fail_at_commit(patch)
        log.append(create_literal_table(spark, [("a", 2), ("b", 2)], schema), 1)
    assert log.read().collect() == log.current().collect() == [("a", 1)]


def test_change_log_compacts_and_ignores_replayed_batches(spark, tmp_path):
    schema = "key string, version int"
    log = ChangeLog(spark, f"{tmp_path}/log", schema, ["key"], fold_every=2)
    log.append(
        create_literal_table(spark, [(f"k{n}", 5) for n in range(100)], schema), 0
    )
    for batch_id, version in ((1, 6), (1, 9), (2, 4), (3, 8), (4, 7), (3, 1)):
        log.append(create_literal_table(spark, [("k0", version)], schema), batch_id)
        log.fold_if_due()
    assert_same_rows(
        log.current().collect(), [("k0", 7), *[(f"k{n}", 5) for n in range(1, 100)]]
    )
    assert {Path(file).parent.name for file in log.current().inputFiles()} == {
        "1",
        "batch_id=4",
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_file_landing",
        "stream_gold_features",
        "stream_financials_upsert",
        "stream_label_feature_join",
        "stream_uploads_to_gold",
    ],
)
def test_small_batch_io_does_not_grow_with_history(spark, medium_dir, tmp_path, name):
    streamed = STREAMED_TABLES.get(name, ["feed_files"])

    def measure_io_bytes(history_size: int) -> tuple[int, int]:
        in_dir = tmp_path / f"in{history_size}"
        out_dir = tmp_path / f"out{history_size}"
        tables = {
            x: pq.read_table(f"{medium_dir}/{x}.parquet") for x in made_up.SCHEMAS
        }
        for table in streamed:
            # Rotate the rows: the first ones predate the reporting period and would incur no I/O.
            rows = tables[table]
            midpoint = len(tables[table]) // 2
            tables[table] = pa.concat_tables([rows[midpoint:], rows[:midpoint]])
        for table, rows in tables.items():
            (in_dir / f"{table}.parquet").mkdir(parents=True)
            history = rows.slice(20, history_size) if table in streamed else rows
            pq.write_table(history, in_dir / f"{table}.parquet" / "history.parquet")
        getattr(jobs, name)(spark, str(in_dir), str(out_dir))
        for table in streamed:
            pq.write_table(
                tables[table].slice(0, 20), in_dir / f"{table}.parquet" / "new.parquet"
            )
        bytes_read_before = get_bytes_read(spark)
        old_mtimes = get_file_mtimes(out_dir)
        getattr(jobs, name)(spark, str(in_dir), str(out_dir))
        changed = [
            p
            for p, _ in set(get_file_mtimes(out_dir).items()) - set(old_mtimes.items())
        ]
        bytes_written = sum(
            (out_dir / p).stat().st_size for p in changed if "part-" in p
        )
        return get_bytes_read(spark) - bytes_read_before, bytes_written

    for baseline_bytes, long_history_bytes in zip(
        measure_io_bytes(20), measure_io_bytes(10**6)
    ):
        assert 0 < long_history_bytes <= 1.2 * baseline_bytes + 10_000


def test_backlog_is_processed_in_size_limited_micro_batches(
    spark, odd_dir, settings, tmp_path
):
    list(write_input_batches(tmp_path / "in", ["raw_loans"]))
    with settings({BATCH_BYTES_SETTING: "1"}):
        curve_df = jobs.stream_bad_rate_curve(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_matches_sql(curve_df, odd_dir, "stream_bad_rate_curve")
    assert len(list(tmp_path.glob("out/streams/*/changes/batch_id=*"))) == 3
