"""Idempotent streaming sinks that tolerate replayed batches and interrupted writes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.folders import Folder
from lendlake.months import as_date
from lendlake.operators.rows import Filter, union_all
from lendlake.operators.versions import deduplicate_by_key
from lendlake.sources.csv_files import STORED_CSV_OPTIONS
from lendlake.sources.feeds import SNAPSHOT_DATE
from lendlake.sources.literals import create_literal_table
from lendlake.sources.tables import get_batch_size_options

BATCH_ID = "batch_id"
COMMITS_DIR = "_commits"
COMPACTION_INTERVAL = 32
_TABLE_MARKER = "_TABLE"
_START_MARKER = "_START"
_DRAFT_DIR = "draft"


class AppendTable:
    """A table partitioned by batch ID, nested under ``snapshot_date`` if ``by_month`` is set.

    A retried batch overwrites its own partitions. Its commit marker is written after the data, so
    readers see only complete batches. The ``admit`` filter is applied to all rows before they are
    written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        *,
        by_month: bool = False,
        fmt: str = "parquet",
        admit: Filter = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self._folder = Folder(spark, root)
        self._month = [SNAPSHOT_DATE] if by_month else []
        self._format = fmt
        self._admit = admit
        self._description = {"schema": schema, "by_month": by_month, "fmt": fmt}
        self._options = STORED_CSV_OPTIONS if fmt == "csv" else {}

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        for batch_id in sorted(map(int, self._folder.names(COMMITS_DIR)), reverse=True):
            if self._folder.read_note(f"{COMMITS_DIR}/{batch_id}") is not None:
                return batch_id
        return -1

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def append(self, rows: DataFrame, batch_id: int, *, rebalance: bool = True) -> None:
        """Append a batch unless it is already committed.

        ``rebalance`` evens out file sizes at the cost of a shuffle.
        """
        if self.has(batch_id):
            return
        if not self._folder.read_note(_TABLE_MARKER):
            self._folder.write_note(_TABLE_MARKER, self._description)
        self._store(self._admit(rows.selectExpr(*self.columns)), batch_id, rebalance)
        self._folder.write_note(f"{COMMITS_DIR}/{batch_id}", {})

    def start_over(self) -> None:
        """Exclude all existing batches from reads in preparation for a full replay."""
        self._folder.write_note(_START_MARKER, {BATCH_ID: self.last_batch() + 1})

    def rewrite_holding(self, delete_filter: Filter) -> None:
        """Reapply ``admit`` to partitions with rows matching ``delete_filter``, committed or not."""
        path_parts = [
            F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
            for c in (*self._month, BATCH_ID)
        ]

        def collect_partitions(rows: DataFrame) -> set[str]:
            return {
                name
                for name, in rows.select(F.concat_ws("/", *path_parts))
                .distinct()
                .collect()
            }

        affected_partitions = collect_partitions(
            delete_filter(self._scan([x for x in self._folder.names() if "=" in x]))
        )
        if affected_partitions:
            retained_df = self._admit(self._scan(sorted(affected_partitions)))
            empty_partitions = affected_partitions - collect_partitions(retained_df)
            self._replace_folders(retained_df)
            empty_df = create_literal_table(self.spark, [], self.schema).drop(
                *self._month
            )
            for name in empty_partitions:
                self._writer(empty_df).save(f"{self.root}/{name}")

    def months(self) -> list[date]:
        partitions = [
            name
            for name in self._folder.names()
            if name.startswith(f"{SNAPSHOT_DATE}=")
        ]
        return sorted(as_date(name.partition("=")[2]) for name in partitions)

    def read(
        self, months: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``months`` from batches with IDs below ``before``.

        Defaults to all months and all committed batches.
        """
        before = self.last_batch() + 1 if before is None else before
        partitions = [
            name for name in self._folder.names() if "=" in name and before > 0
        ]
        if months is not None:
            requested_partitions = {f"{SNAPSHOT_DATE}={month}" for month in months}
            partitions = [name for name in partitions if name in requested_partitions]
        first_batch_id = (self._folder.read_note(_START_MARKER) or {}).get(BATCH_ID, 0)
        return (
            self._scan(partitions)
            .filter(F.col(BATCH_ID).between(first_batch_id, before - 1))
            .drop(BATCH_ID)
        )

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including ``batch_id``. Not for tables partitioned by month."""
        return self._scan(
            [name for n in batch_ids if self._folder.exists(name := f"{BATCH_ID}={n}")]
        )

    def _store(self, rows: DataFrame, batch_id: int, rebalance: bool) -> None:
        rows = rows.hint("rebalance", *self._month) if rebalance else rows
        self._replace_folders(rows.withColumn(BATCH_ID, F.lit(batch_id)))

    def _replace_folders(self, rows: DataFrame) -> None:
        writer = self._writer(rows).partitionBy(*self._month, BATCH_ID)
        writer.save(self.root, partitionOverwriteMode="dynamic")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.mode("overwrite").format(self._format).options(**self._options)
        )

    def _scan(self, partitions: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(BATCH_ID, "long")
        if not partitions:
            return create_literal_table(self.spark, [], schema)
        reader = (
            self.spark.read.format(self._format).schema(schema).options(**self._options)
        )
        df = reader.load(
            [f"{self.root}/{name}" for name in partitions], basePath=self.root
        )
        return df.selectExpr(*schema.names)


class ChangeLog(AppendTable):
    """A changelog for a table keyed by ``keys``. Each batch writes only the rows it changes.

    Every ``fold_every`` batches, the log is compacted into a full snapshot, so readers need only
    that snapshot and later batches. Snapshots alternate between two folders, and a marker records
    which one is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
        admit: Filter = lambda rows: rows,
    ) -> None:
        super().__init__(spark, root, schema, admit=admit)
        self._description = {"schema": schema, "keys": list(keys)}
        self._keys, self._fold_every = keys, fold_every

    def current(self) -> DataFrame:
        """Return the latest row for each key, ordered by batch ID."""
        snapshot_batch_id, slot = self._fold()
        df = self.batches(range(snapshot_batch_id + 1, self.last_batch() + 1))
        if snapshot_batch_id >= 0:
            snapshot_df = self.spark.read.schema(self.schema).parquet(
                f"{self.root}_folded/{slot}"
            )
            df = union_all(
                [df, snapshot_df.withColumn(BATCH_ID, F.lit(snapshot_batch_id))]
            )
        return deduplicate_by_key(df, self._keys, [BATCH_ID]).drop(BATCH_ID)

    def fold_if_due(self) -> None:
        if self.last_batch() - self._fold()[0] >= self._fold_every:
            self._write_fold()

    def rewrite_holding(self, delete_filter: Filter) -> None:
        """Rewrite both snapshots before the log, so a retry can still find the rows to delete."""
        changelog_df = self._scan(
            [name for name in self._folder.names() if "=" in name]
        )
        if (
            Folder(self.spark, f"{self.root}_folded").exists()
            and not delete_filter(changelog_df).isEmpty()
        ):
            self._write_fold()
            self._write_fold()
        super().rewrite_holding(delete_filter)

    def _write_fold(self) -> None:
        slot = 1 - self._fold()[1]
        self._writer(self._admit(self.current())).save(f"{self.root}_folded/{slot}")
        self._folder.write_note(f"_folds/{self.last_batch()}", {"slot": slot})

    def _fold(self) -> tuple[int, int]:
        for batch_id in sorted(map(int, self._folder.names("_folds")), reverse=True):
            if metadata := self._folder.read_note(f"_folds/{batch_id}"):
                return batch_id, metadata["slot"]
        return -1, 1


class IntermediateTable(AppendTable):
    """A table consumed by a downstream stream, written as one file per input task.

    The file source tracks files by name, so each batch is published atomically and only once, and
    erasures rewrite files in place under their existing names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        admit: Filter = lambda rows: rows,
    ) -> None:
        super().__init__(spark, root, schema, admit=admit)
        self._description = {"schema": schema, "relayed": True}

    def stream(self) -> DataFrame:
        # By default Spark stops tracking a file after a week and would reprocess it if rewritten.
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.options(**get_batch_size_options(self.spark)).parquet(
            f"{self.root}/{BATCH_ID}=*"
        )

    def rewrite_holding(self, delete_filter: Filter) -> None:
        """Reapply ``admit`` in place to files with rows matching ``delete_filter``.

        Staged data from an interrupted batch is cleared, since that batch will be replayed.
        """
        partition_paths = [
            f"{self.root}/{name}" for name in self._folder.names() if "=" in name
        ]
        empty_df = create_literal_table(self.spark, [], self.schema)
        if (
            self._data_files(_DRAFT_DIR)
            and not self._read([f"{self.root}/{_DRAFT_DIR}"]).isEmpty()
        ):
            self._draft(empty_df)
        if not partition_paths:
            return
        matches = (
            delete_filter(self._read(partition_paths))
            .select(BATCH_ID, "file")
            .distinct()
            .collect()
        )
        if affected_files := [
            f"{BATCH_ID}={batch_id}/{file}" for batch_id, file in matches
        ]:
            retained_df = self._admit(
                self._read([f"{self.root}/{name}" for name in affected_files])
            )
            self._draft(retained_df.repartition(BATCH_ID, "file"), BATCH_ID, "file")
            staging_dirs = {
                name: f"{_DRAFT_DIR}/{name.replace('/', '/file=')}"
                for name in affected_files
            }
            empty_files = [
                name
                for name in affected_files
                if not self._folder.exists(staging_dirs[name])
            ]
            for name in staging_dirs.keys() - empty_files:
                self._folder.revise(name, *self._data_files(staging_dirs[name]))
            for name in empty_files:
                self._draft(empty_df)
                self._folder.revise(name, *self._data_files(_DRAFT_DIR))

    def _store(self, rows: DataFrame, batch_id: int, rebalance: bool) -> None:
        if not self._folder.exists(partition := f"{BATCH_ID}={batch_id}"):
            self._draft(rows)
            self._folder.move(_DRAFT_DIR, partition)

    def _draft(self, rows: DataFrame, *partition_cols: str) -> None:
        writer = (
            self._writer(rows)
            .option("maxRecordsPerFile", 0)
            .partitionBy(list(partition_cols))
        )
        writer.save(f"{self.root}/{_DRAFT_DIR}", partitionOverwriteMode="static")

    def _data_files(self, folder: str) -> list[str]:
        return [
            f"{folder}/{x}"
            for x in self._folder.names(folder)
            if x.endswith(".parquet")
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*paths)
        batch_id_sql = (
            f"regexp_extract(_metadata.file_path, '([0-9]+)/[^/]*$') AS {BATCH_ID}"
        )
        return df.selectExpr("*", batch_id_sql, "_metadata.file_name AS file")


def discover_tables(
    spark: SparkSession, path: str, admit: Filter
) -> Iterator[AppendTable]:
    """Recursively yield the streaming sink tables under ``path``, identified by their markers."""
    folder = Folder(spark, path)
    if metadata := folder.read_note(_TABLE_MARKER):
        table_cls = ChangeLog if "keys" in metadata else AppendTable
        yield (IntermediateTable if metadata.pop("relayed", False) else table_cls)(
            spark, path, **metadata, admit=admit
        )
        return
    for name in folder.subfolders():
        if not name.startswith(("_", ".")):
            yield from discover_tables(spark, f"{path}/{name}", admit)
