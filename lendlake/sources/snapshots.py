"""Tables partitioned by month, supporting partition overwrites and appends."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from json import loads
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.folders import Folder
from lendlake.months import as_date
from lendlake.operators.rows import Filter, quoted, union_all
from lendlake.runtime import run_concurrently
from lendlake.sources.csv_files import STORED_CSV_OPTIONS
from lendlake.sources.feeds import SNAPSHOT_DATE
from lendlake.sources.literals import create_literal_table

FINISHED_MARKER = "_FINISHED"
_REWRITE_MARKER = "_REWRITING"
_APPEND_MARKER = "_ADDING"
_INCREMENTS_DIR = "_added"
STAGING_DIR = "_staging"

# A partition with this many increments is compacted before the next append.
MAX_ADDITIONS = 256

# With one open file per partition, a task avoids sorting its rows by month and spilling them.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

# Readers detect the codec per file, so partitions written without these options remain readable.
COMPRESSION_OPTIONS = {
    "csv": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    "parquet": {"compression": "zstd"},
}

# Maps each month to the versions of the upstream tables it was built from.
InputVersions = Mapping[date, Mapping[str, str]]


class UnfinishedSnapshotError(RuntimeError):
    """Raised when a partition has files from a run that did not complete."""


@dataclass(frozen=True)
class Increment:
    """An append that took a partition from ``parent`` (``None`` if new) to ``version``."""

    version: str
    parent: str | None
    rows: int
    schema: str


@dataclass(frozen=True)
class SnapshotMetadata:
    """Metadata of a committed partition. ``version`` changes whenever its rows may have changed.

    ``schema`` describes the base files, excluding any ``additions``.
    """

    rows: int
    schema: str
    run_id: str | None = None
    version: str = ""
    inputs: Mapping[str, str] = field(default_factory=dict)
    additions: tuple[Increment, ...] = ()
    buckets: int = 0

    @classmethod
    def from_note(cls, data: dict) -> SnapshotMetadata:
        return cls(
            **data
            | {"additions": tuple(Increment(**x) for x in data.get("additions", ()))}
        )

    @property
    def columns(self) -> set[str]:
        schemas = {self.schema, *(increment.schema for increment in self.additions)}
        return {
            column["name"] for schema in schemas for column in loads(schema)["fields"]
        }

    def since(self, version: str | None) -> tuple[Increment, ...] | None:
        """Return increments after ``version``, or ``None`` if the partition changed otherwise."""
        history = [*(increment.parent for increment in self.additions), self.version]
        return self.additions[history.index(version) :] if version in history else None


def in_months(months: Iterable[date]) -> Column:
    """Return a predicate testing whether the date column ``snapshot_date`` is in ``months``."""
    date_literals = ", ".join(f"DATE'{month}'" for month in months)
    return F.expr(f"{SNAPSHOT_DATE} IN ({date_literals})" if date_literals else "false")


def build_month_spine(spark: SparkSession, months: Iterable[date]) -> DataFrame:
    """Return one ``snapshot_date`` row per month, for reports that must include empty months."""
    return create_literal_table(
        spark, [(month,) for month in months], f"{SNAPSHOT_DATE} date"
    )


def collect_months(df: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates of an ingested table (at most one per calendar month)."""
    return sorted(
        row[SNAPSHOT_DATE] for row in df.select(SNAPSHOT_DATE).distinct().collect()
    )


class SnapshotStore:
    """A Parquet or CSV table under ``root``, partitioned by ``snapshot_date``.

    A partition is committed once its directory contains a ``_FINISHED`` marker, which is written
    after the data and removed with the directory on overwrite. The marker records the partition's
    schema, so partitions with different columns are still read by name. Any Spark or Hive-style
    reader can read the directories directly.

    ``schema`` is used while the table has no stored partitions. ``admit`` is a filter applied to
    all rows before they are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        fmt: str = "parquet",
        admit: Filter = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.buckets = 0
        self._schema = schema
        self._format = fmt
        self._admit = admit
        self._options = STORED_CSV_OPTIONS if fmt == "csv" else {}
        self._folder = Folder(spark, self.root)

    def path(self, month: date) -> str:
        return f"{self.root}/{partition_dir_name(month)}"

    def replace(
        self,
        rows: DataFrame,
        months: Iterable[date | str],
        *,
        run_id: str | None = None,
        inputs: InputVersions | None = None,
        rebalance: bool = True,
    ) -> dict[date, int]:
        """Overwrite ``months`` with ``rows`` and return the row count per month.

        A listed month with no rows is truncated; other months are untouched. All months are written
        in one job that overwrites nothing until every task has succeeded, so ``rows`` may read from
        this store. Pass ``rebalance=False`` if the source files are already partitioned by month,
        to skip the shuffle that evens out file sizes.
        """
        self.recover()
        counts = self.draft(rows, months, rebalance=rebalance)
        self.finish(counts, rows.schema, run_id, inputs)
        return counts

    def draft(
        self,
        rows: DataFrame,
        months: Iterable[date | str],
        *,
        rebalance: bool = True,
        mode: str = "overwrite",
    ) -> dict[date, int]:
        """Write like :meth:`replace`, without commit markers. Mode ``append`` extends a draft."""
        months = sorted(set(map(as_date, months)))
        if not months:
            return {}
        counts = self._write(
            self._arranged(self._admit(rows), months, rebalance), months, mode
        )
        existing_dirs = set(self._folder.names()) if mode == "overwrite" else set()
        stale = [
            month
            for month in months
            if not counts[month] and partition_dir_name(month) in existing_dirs
        ]
        run_concurrently(
            self.spark, lambda m: self._empty_out(self.path(m), rows.schema), stale
        )
        return counts

    def finish(
        self,
        counts: Mapping[date, int],
        schema: StructType,
        run_id: str | None = None,
        inputs: InputVersions | None = None,
    ) -> None:
        """Commit the partitions written by :meth:`draft`, each with a new version."""
        self._write_notes(self._new_notes(counts, schema, run_id, inputs or {}))

    def rewrite(
        self,
        rows: DataFrame,
        months: Sequence[date],
        run_id: str | None = None,
        *,
        inputs: InputVersions | None = None,
        same_version: bool = False,
        rebalance: bool = True,
    ) -> dict[date, int]:
        """Overwrite ``months`` like :meth:`replace`, with ``rows`` read from those same months.

        The rows cannot be recomputed after an interruption, so a write-ahead marker lets
        :meth:`recover` complete the commit. Input versions are preserved unless ``inputs`` is
        given. With ``same_version``, the rewrite does not invalidate downstream tables.
        """
        if not months:
            return {}
        self.recover()
        previous = {
            month: metadata
            for month, metadata in self.snapshots(months).items()
            if metadata
        }
        inputs = inputs or {
            month: metadata.inputs for month, metadata in previous.items()
        }
        updated = self._new_notes(dict.fromkeys(months, 0), rows.schema, run_id, inputs)
        for month, old in previous.items() if same_version else ():
            updated[month] = replace(
                updated[month], version=old.version, run_id=old.run_id
            )
        self._folder.write_note(_REWRITE_MARKER, _serialize_metadata(updated))
        counts = self.draft(rows, months, rebalance=rebalance)
        self._write_notes(
            {m: replace(metadata, rows=counts[m]) for m, metadata in updated.items()}
        )
        self._folder.write_note(_REWRITE_MARKER, {})
        return counts

    def append(
        self,
        rows: DataFrame,
        months: Sequence[date],
        name: str | None = None,
        *,
        inputs: InputVersions | None = None,
        rebalance: bool = True,
    ) -> dict[date, int]:
        """Append ``rows`` to ``months`` as new files and return the count added per month.

        Existing files are untouched, and the columns may differ from the stored ones. The rows are
        staged first; a single marker then commits all months, and :meth:`recover` can move the
        files into place after an interruption. ``name`` is an idempotency key: a repeated append is
        ignored, even if its months have since changed. A month with no new rows is updated only if
        it appears in ``inputs``. See :meth:`replace` for ``rebalance``.
        """
        return self._add(rows, months, name, inputs or {}, {}, rebalance)

    def compact(
        self, months: Iterable[date] | None = None, additions: int = 1
    ) -> list[date]:
        """Compact the months with at least ``additions`` increments and return those months."""
        self.recover()
        to_compact = [
            m
            for m, metadata in self._finished(months).items()
            if len(metadata.additions) >= additions
        ]
        if to_compact:
            self.rewrite(self.read(to_compact), to_compact, same_version=True)
        return to_compact

    def recover(self) -> None:
        """Complete an interrupted rewrite whose files are in place, or a committed append."""
        if intent := self._folder.read_note(_REWRITE_MARKER):
            for month, snapshot in self.snapshots(intent).items():
                if snapshot is None:
                    metadata = SnapshotMetadata.from_note(intent[str(month)])
                    row_count = self._scan(metadata.schema, [self.path(month)]).count()
                    self._folder.write_note(
                        _marker_path(month), asdict(replace(metadata, rows=row_count))
                    )
            self._folder.write_note(_REWRITE_MARKER, {})
        self._finish_addition()

    def forget_uncommitted(self) -> None:
        """Discard uncommitted appends by overwriting the staging directory with an empty table."""
        self.recover()
        staged = [f"{STAGING_DIR}/{name}" for name in self._folder.names(STAGING_DIR)]
        if any(self._folder.names(name) for name in staged if "=" in name):
            self._empty_out(
                f"{self.root}/{STAGING_DIR}", StructType.fromDDL("nothing string")
            )

    def marked_rows(self, column: str, months: Iterable[date]) -> DataFrame | None:
        """Return rows where ``column`` is not null, or ``None`` if no committed month has it."""
        self.recover()
        stored = self.snapshots(months).items()
        matching_months = [
            month
            for month, metadata in stored
            if metadata and column in metadata.columns
        ]
        return (
            self.read(matching_months).filter(F.col(column).isNotNull())
            if matching_months
            else None
        )

    def read(self, months: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given months (all by default) without listing files in other partitions.

        A missing month yields no rows. An uncommitted one raises :class:`UnfinishedSnapshotError`.
        """
        snapshots = self._finished(months)
        if not snapshots:
            return create_literal_table(self.spark, [], self._schema)
        paths_by_schema = defaultdict(list)
        for month, snapshot in snapshots.items():
            paths_by_schema[snapshot.schema] += (
                [self.path(month)] if snapshot.rows else []
            )
        rows = union_all(
            self._scan(schema, paths) for schema, paths in paths_by_schema.items()
        )
        additions = {
            month: metadata.additions
            for month, metadata in snapshots.items()
            if metadata.additions
        }
        return self._with_added(rows, self.added(additions)) if additions else rows

    def added(self, additions: Mapping[date, Sequence[Increment]]) -> DataFrame:
        """Read the given increments without opening any other files in their partitions."""
        by_schema = defaultdict(list)
        for month, increments in additions.items():
            for increment in increments:
                by_schema[increment.schema] += (
                    [(month, increment.version)] if increment.rows else []
                )
        scans = [
            self._scan_added(schema, month_versions)
            for schema, month_versions in by_schema.items()
        ]
        return (
            union_all(scans)
            if scans
            else create_literal_table(self.spark, [], self._schema)
        )

    def row_counts(self, months: Iterable[date | str] | None = None) -> dict[date, int]:
        """Return the row count per stored month from metadata, without scanning data."""
        return {
            month: snapshot.rows for month, snapshot in self._finished(months).items()
        }

    def snapshots(
        self, months: Iterable[date | str] | None = None
    ) -> dict[date, SnapshotMetadata | None]:
        """Return metadata per existing partition in month order, with ``None`` if uncommitted."""
        prefix = f"{SNAPSHOT_DATE}="
        names = [name for name in self._folder.names() if name.startswith(prefix)]
        existing = {date.fromisoformat(name.removeprefix(prefix)) for name in names}
        if months is not None:
            existing &= set(map(as_date, months))
        markers = zip(
            sorted(existing),
            self._folder.read_notes(map(_marker_path, sorted(existing))),
        )
        return {
            month: SnapshotMetadata.from_note(data) if data else None
            for month, data in markers
        }

    def pending(self, months: Iterable[date], run_id: str | None) -> list[date]:
        """Return the ``months`` not yet committed by ``run_id``, or all if it is ``None``."""
        months = list(months)
        stored = self.snapshots(months) if run_id is not None else {}
        committed = {
            month
            for month, metadata in stored.items()
            if metadata and metadata.run_id == run_id
        }
        return [month for month in months if month not in committed]

    def _finished(
        self, months: Iterable[date | str] | None
    ) -> dict[date, SnapshotMetadata]:
        snapshots = self.snapshots(months)
        unfinished = [
            str(month) for month, snapshot in snapshots.items() if snapshot is None
        ]
        if unfinished:
            raise UnfinishedSnapshotError(
                f"Rebuild {', '.join(unfinished)} of {self.root} first."
            )
        return snapshots

    def _new_notes(
        self,
        counts: Mapping[date, int],
        schema: StructType,
        run_id: str | None,
        inputs: InputVersions,
    ) -> dict[date, SnapshotMetadata]:
        template = SnapshotMetadata(
            0, schema.toNullable().json(), run_id, buckets=self.buckets
        )
        return {
            month: replace(
                template,
                rows=row_count,
                version=uuid4().hex,
                inputs=inputs.get(month, {}),
            )
            for month, row_count in counts.items()
        }

    def _write_notes(self, snapshots: Mapping[date, SnapshotMetadata]) -> None:
        self._folder.write_notes(
            {_marker_path(month): asdict(x) for month, x in snapshots.items()}
        )

    def _add(
        self,
        rows: DataFrame,
        months: Sequence[date],
        name: str | None,
        inputs: InputVersions,
        superseded_counts: Mapping[date, int],
        rebalance: bool = True,
    ) -> dict[date, int]:
        self.compact(months, MAX_ADDITIONS)
        if not months or (name and self._folder.exists(f"{_INCREMENTS_DIR}/{name}")):
            return {}
        filtered_df = self._admit(rows)
        output_df = (
            _rebalance_by_month(filtered_df, months) if rebalance else filtered_df
        )
        counts = self._write(output_df, list(months), path=f"{self.root}/{STAGING_DIR}")
        previous, updated = self._finished(months), {}
        for month, new in self._new_notes(counts, rows.schema, None, inputs).items():
            if new.rows or month in inputs:
                parent = previous[month].version if month in previous else None
                old = previous.get(month) or SnapshotMetadata(0, new.schema)
                updated[month] = replace(
                    old,
                    rows=old.rows + new.rows - superseded_counts.get(month, 0),
                    version=new.version,
                    inputs=inputs.get(month, old.inputs),
                    additions=(
                        *old.additions,
                        Increment(new.version, parent, new.rows, new.schema),
                    ),
                )
        self._folder.write_note(
            _APPEND_MARKER, {"name": name, "months": _serialize_metadata(updated)}
        )
        self._finish_addition()
        return counts

    def _finish_addition(self) -> None:
        """Publish the files and metadata of a committed append. Every step is idempotent."""
        if intent := self._folder.read_note(_APPEND_MARKER):
            snapshots = {
                as_date(m): SnapshotMetadata.from_note(x)
                for m, x in intent["months"].items()
            }
            for month, metadata in snapshots.items():
                self._move_in(partition_dir_name(month), metadata.version)
            self._write_notes(snapshots)
            if intent["name"]:
                self._folder.write_note(f"{_INCREMENTS_DIR}/{intent['name']}", {})
            self._folder.write_note(_APPEND_MARKER, {})

    def _move_in(self, month: str, version: str) -> None:
        for file in self._folder.names(f"{STAGING_DIR}/{month}"):
            self._folder.move(
                f"{STAGING_DIR}/{month}/{file}", f"{month}/added-{version}-{file}"
            )

    def _scan_added(
        self, schema: str, month_versions: Sequence[tuple[date, str]]
    ) -> DataFrame:
        paths = sorted({self.path(month) for month, _ in month_versions})
        versions = ",".join(version for _, version in month_versions)
        return self._scan(schema, paths, f"added-{{{versions}}}-*")

    def _with_added(self, rows: DataFrame, added_rows: DataFrame) -> DataFrame:
        return union_all([rows, added_rows])

    def _arranged(
        self, rows: DataFrame, months: Sequence[date], rebalance: bool
    ) -> DataFrame:
        return _rebalance_by_month(rows, months) if rebalance else rows

    def _write(
        self,
        rows: DataFrame,
        months: list[date],
        mode: str = "overwrite",
        path: str | None = None,
    ) -> dict[date, int]:
        """Write and count rows in the same stage, where Spark counts a retried task only once."""
        observation = Observation()
        count_exprs = [
            F.expr(f"count_if({SNAPSHOT_DATE} = DATE'{month}') AS `{month}`")
            for month in months
        ]
        self._save(
            rows.observe(observation, *count_exprs).filter(in_months(months)),
            mode,
            path,
        )
        return {
            date.fromisoformat(month): count for month, count in observation.get.items()
        }

    def _save(self, rows: DataFrame, mode: str, path: str | None) -> None:
        if self.spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
            self.spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
        writer = self._writer(rows).mode(mode).partitionBy(SNAPSHOT_DATE)
        writer.save(
            path or self.root, partitionOverwriteMode="static" if path else "dynamic"
        )

    def _empty_out(self, path: str, schema: StructType) -> None:
        """Truncate ``path``. Dynamic overwrite leaves stale data in partitions with no new rows."""
        self._writer(
            create_literal_table(self.spark, [], schema.toNullable()).drop(
                SNAPSHOT_DATE
            )
        ).save(path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        options = self._options | COMPRESSION_OPTIONS[self._format]
        writer = rows.write.mode("overwrite").format(self._format).options(**options)
        # In a single-column CSV, an unquoted null would be an empty line, which readers skip.
        is_single_column_csv = (
            self._format == "csv" and len(set(rows.columns) - {SNAPSHOT_DATE}) == 1
        )
        return writer.option("quoteAll", True) if is_single_column_csv else writer

    def _scan(
        self, schema_json: str, paths: list[str], file_glob: str = "part-*"
    ) -> DataFrame:
        schema = StructType.fromJson(loads(schema_json))
        if not paths:
            return create_literal_table(self.spark, [], schema)
        reader = (
            self.spark.read.format(self._format).schema(schema).options(**self._options)
        )
        rows = reader.load(paths, basePath=self.root, pathGlobFilter=file_glob)
        return rows.selectExpr(*map(quoted, schema.names))


def partition_dir_name(month: date) -> str:
    return f"{SNAPSHOT_DATE}={month}"


def _marker_path(month: date) -> str:
    return f"{partition_dir_name(month)}/{FINISHED_MARKER}"


def _serialize_metadata(snapshots: Mapping[date, SnapshotMetadata]) -> dict[str, dict]:
    return {str(month): asdict(metadata) for month, metadata in snapshots.items()}


def _rebalance_by_month(rows: DataFrame, months: Sequence[date]) -> DataFrame:
    """Repartition by month, letting adaptive execution split large months into even tasks."""
    return (
        rows.hint("rebalance", SNAPSHOT_DATE)
        if len(months) > 1
        else rows.hint("rebalance")
    )
