"""Tests for CSV I/O, snapshot stores and temporary folders, using synthetic edge-case strings."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendlake import runtime
from lendlake.sources.csv_files import (
    MalformedLinesError,
    export_csv,
    scan_csv,
    read_feed,
)
from lendlake.sources.feeds import ATTRIBUTES
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import (
    FINISHED_MARKER,
    SnapshotStore,
    UnfinishedSnapshotError,
)
from tests.comparing import assert_same_rows
from tests.made_up import DIRTY_NUMBERS, DIRTY_TEXTS, write_csv
from tests.tables import find_changed_folders, get_file_mtimes

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)
SCHEMA = "name string, snapshot_date date, note string"


@pytest.fixture(params=["parquet", "csv"])
def store(request, spark, tmp_path):
    return SnapshotStore(spark, tmp_path / "store", SCHEMA, request.param)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    random_strings = [
        "".join(rng.choices('a ,"\\\r\n\t\0#\ufeff', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    values = [*DIRTY_TEXTS, *DIRTY_NUMBERS, *random_strings, "x" * 100_000]
    return [(name, JAN, note) for name, note in zip(values, reversed(values))] + [
        (None, JAN, None)
    ]


def with_empty_as_null(rows):
    return [tuple(value or None for value in row) for row in rows]


def test_csv_snapshot_round_trips_edge_case_strings(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path, SCHEMA, "csv")
    store.replace(create_literal_table(spark, make_edge_case_rows(), SCHEMA), [JAN])
    assert_same_rows(store.read().collect(), with_empty_as_null(make_edge_case_rows()))


def test_single_column_null_row_is_not_skipped_as_blank_line(spark, tmp_path):
    schema = "name string, snapshot_date date"
    rows = [(None, JAN), (" ", JAN), ("a", JAN)]
    store = SnapshotStore(spark, tmp_path, schema, "csv")
    store.replace(create_literal_table(spark, rows, schema), [JAN])
    assert_same_rows(store.read().collect(), rows)


def test_csv_export_and_scan_round_trip_edge_case_strings(spark, tmp_path):
    rows = [(name, note) for name, _, note in make_edge_case_rows()]
    path = export_csv(
        create_literal_table(spark, rows, "a string, b string"), str(tmp_path / "out")
    )
    assert_same_rows(scan_csv(spark, path).collect(), with_empty_as_null(rows))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_feed_matches_columns_by_name_ignoring_case_and_order(
    spark, tmp_path, line_end
):
    path_a = write_csv(
        tmp_path / "a.csv",
        [{"Age": "007", "Customer_ID": 'a, "b"\nc', "Branch": ""}],
        line_end,
    )
    path_b = write_csv(
        tmp_path / "b.csv",
        [{"\ufeffcustomer_id": " d ", "ssn": "\\", "age": "1"}],
        line_end,
    )
    df = read_feed(spark, ATTRIBUTES, [path_a, path_b])
    assert df.columns == ["age", "customer_id", "Branch", "ssn"]
    assert_same_rows(
        df.collect(), [("007", 'a, "b"\nc', None, None), ("1", " d ", None, "\\")]
    )


def test_scan_csv_rejects_folder_with_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [{"age": "1", "ssn": "2"}])
    write_csv(tmp_path / "b.csv", [{"ssn": "2", "age": "1"}])
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path)).collect()


def test_scan_csv_infers_schema_when_requested(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        [{"n": "1", "x": "1.5", "t": "2_"}, {"n": "", "x": "2", "t": "3"}],
    )
    assert scan_csv(spark, path, infer=True).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("t", "string"),
    ]


def test_csv_without_multiline_records_is_split_into_partitions(
    spark, settings, tmp_path
):
    path = write_csv(
        tmp_path / "a.csv", [{"n": str(n), "m": 'x,"y"'} for n in range(2000)]
    )
    with settings({"spark.sql.files.maxPartitionBytes": "2000"}):
        df = scan_csv(spark, path)
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        assert df.count() == 2000


@pytest.mark.parametrize(
    "strays",
    [
        {0: '"0,x'},
        {3: '3,5"', 900: '"900,x'},
        {5: '"5,x', 700: '700,x"'},
        {9: '9,a"b"c'},
    ],
    ids=["unclosed", "closed first", "across quoted lines", "within a field"],
)
def test_scan_csv_quarantines_only_lines_with_stray_quotes(
    spark, settings, tmp_path, strays
):
    lines = [strays.get(n, f'{n},"x,y"') for n in range(1001)]
    (tmp_path / "damaged.csv").write_text("\n".join(["N,m", *lines, ""]))
    write_csv(tmp_path / "spanning.csv", [{"N": "-1", "m": 'two\n"lines"\n' * 500}])
    write_csv(tmp_path / "plain.csv", [{"N": "-2", "m": ""}])
    malformed = []
    with settings({"spark.sql.files.maxPartitionBytes": "2000"}):
        with pytest.raises(MalformedLinesError, match="damaged.csv"):
            scan_csv(spark, str(tmp_path))
        result = scan_csv(
            spark, str(tmp_path), set_aside=lambda df: malformed.extend(df.collect())
        )
        assert result.select(F.spark_partition_id()).distinct().count() > 4
        valid = [(str(n), "x,y") for n in range(1001) if n not in strays]
        assert_same_rows(
            result.collect(), [*valid, ("-1", 'two\n"lines"\n' * 500), ("-2", None)]
        )
    assert sorted(row.line for row in malformed) == sorted(strays.values())


def test_new_store_reads_as_empty(spark, store):
    assert store.read().dtypes == create_literal_table(spark, [], SCHEMA).dtypes
    assert store.read().count() == store.read([JAN]).count() == 0


def test_replace_overwrites_only_requested_partitions(spark, store):
    old_rows = [("a", JAN, "1"), ("b", FEB, "2"), ("b", FEB, "2"), ("c", MAR, "3")]
    assert store.replace(
        create_literal_table(spark, old_rows, SCHEMA), [JAN, FEB, MAR]
    ) == {
        JAN: 1,
        FEB: 2,
        MAR: 1,
    }
    old_mtimes = get_file_mtimes(store.root)

    new_df = create_literal_table(
        spark, [("d", JAN, "4"), ("not asked for", MAR, "5")], SCHEMA
    )
    assert store.replace(new_df, [JAN, FEB]) == {JAN: 1, FEB: 0}
    assert_same_rows(store.read().collect(), [("d", JAN, "4"), ("c", MAR, "3")])
    assert find_changed_folders(old_mtimes, get_file_mtimes(store.root)) == {
        f"snapshot_date={m}" for m in (JAN, FEB)
    }
    assert store.read([FEB]).count() == 0


def test_cleared_partition_is_empty_for_external_readers(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path, SCHEMA)
    store.replace(
        create_literal_table(spark, [("a", JAN, "1"), ("b", FEB, "2")], SCHEMA),
        [JAN, FEB],
    )
    store.replace(create_literal_table(spark, [], SCHEMA), [JAN])
    assert spark.read.parquet(store.path(JAN)).count() == 0
    assert spark.read.parquet(store.root).collect() == [("b", "2", FEB)]


def test_read_prunes_unrequested_partitions(spark, store):
    store.replace(
        create_literal_table(spark, [("a", JAN, "1"), ("b", FEB, "2")], SCHEMA),
        [JAN, FEB],
    )
    assert {
        Path(file).parent.name for file in store.read(["2023-02-01"]).inputFiles()
    } == {f"snapshot_date={FEB}"}


def test_read_merges_partition_schemas_by_column_name(spark, store):
    store.replace(create_literal_table(spark, [("a", JAN, "1")], SCHEMA), [JAN])
    store.replace(
        create_literal_table(
            spark, [("x", "b", FEB)], "extra string, name string, snapshot_date date"
        ),
        [FEB],
    )
    assert_same_rows(
        store.read().collect(), [("a", JAN, "1", None), ("b", FEB, None, "x")]
    )


@pytest.mark.parametrize("leftover", [None, "", '{"rows": 1, "sch'])
def test_read_rejects_uncommitted_partition(spark, tmp_path, leftover):
    store = SnapshotStore(spark, tmp_path, SCHEMA)
    df = create_literal_table(spark, [("a", JAN, "1"), ("b", FEB, "2")], SCHEMA)
    store.replace(df, [JAN], run_id="one")
    df.drop("snapshot_date").write.parquet(store.path(FEB))
    if leftover is not None:
        Path(store.path(FEB), FINISHED_MARKER).write_text(leftover)

    with pytest.raises(UnfinishedSnapshotError, match="2023-02-01"):
        store.read()
    assert store.read([JAN]).count() == 1
    assert store.pending([JAN, FEB, MAR], "one") == [FEB, MAR]
    assert store.pending([JAN], "two") == store.pending([JAN], None) == [JAN]


def test_failed_write_preserves_existing_partitions(spark, store):
    store.replace(create_literal_table(spark, [("a", JAN, "1")], SCHEMA), [JAN])
    failing_df = store.read().withColumn(
        "note", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(failing_df, [JAN])
    assert store.read().collect() == [("a", JAN, "1")]


def test_temp_folders_are_unique_and_under_shared_folder(spark):
    first = runtime.resolve_output_folder(spark)
    second = runtime.resolve_output_folder(spark)
    assert first != second
    assert first.startswith(runtime.get_shared_folder(spark))
    assert runtime.resolve_output_folder(spark, "/some/where") == "/some/where"


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
